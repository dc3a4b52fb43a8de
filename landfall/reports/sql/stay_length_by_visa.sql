-- uses: immigration_fact
SELECT
    country_code, visa_type, count(*) AS stays, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM (SELECT *, (departure_date - arrival_date)::INT AS days FROM immigration_fact)
WHERE days >= 0
GROUP BY country_code, visa_type
