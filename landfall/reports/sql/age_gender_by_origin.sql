-- uses: immigrant_dim
WITH aged AS (
    SELECT *, CASE WHEN year(arrival_date) - birth_year BETWEEN 0 AND 120 THEN year(arrival_date) - birth_year END
        AS age
    FROM immigrant_dim
)
SELECT
    country_of_origin, gender, (age // 10 * 10)::INT AS age_band, count(*) AS arrivals, avg(age) AS mean_age,
    count(*) / sum(count(*)) OVER (PARTITION BY country_of_origin) AS share
FROM aged
GROUP BY country_of_origin, gender, age_band
