-- uses: immigration_fact
SELECT count(*) AS n FROM immigration_fact
