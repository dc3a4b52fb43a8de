-- uses: listed_countries
WITH flows AS (
    SELECT
        TRY_CAST(trunc(i94cit) AS BIGINT) AS citizenship_code,
        TRY_CAST(trunc(i94res) AS BIGINT) AS residence_code,
        count(*) AS n
    FROM (SELECT DISTINCT * FROM arrivals)
    GROUP BY ALL
)
SELECT
    citizenship_code,
    residence_code,
    (SELECT min(country) FROM listed_countries WHERE code = citizenship_code) AS citizenship,
    (SELECT min(country) FROM listed_countries WHERE code = residence_code) AS residence,
    n AS arrivals,
    n / sum(n) OVER (PARTITION BY citizenship_code) AS share
FROM flows
WHERE citizenship_code IS NOT NULL AND residence_code IS NOT NULL
