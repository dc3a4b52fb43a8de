-- uses: immigration_fact
SELECT * FROM immigration_fact
