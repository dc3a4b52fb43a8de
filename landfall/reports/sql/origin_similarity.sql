-- uses: immigration_fact
WITH profiles AS (
    SELECT country_code, iata_code, count(*) AS n, sqrt(sum(count(*) ** 2) OVER (PARTITION BY country_code)) AS norm
    FROM immigration_fact
    WHERE country_code IS NOT NULL AND iata_code IS NOT NULL
    GROUP BY country_code, iata_code
)
SELECT
    a.country_code AS country_a, b.country_code AS country_b, count(*) AS shared_ports,
    sum(a.n * b.n) / (max(a.norm) * max(b.norm)) AS similarity
FROM profiles a
JOIN profiles b ON a.iata_code = b.iata_code AND a.country_code < b.country_code
GROUP BY country_a, country_b
