-- uses: immigration_fact
SELECT * FROM immigration_fact ORDER BY ALL NULLS LAST LIMIT 20
