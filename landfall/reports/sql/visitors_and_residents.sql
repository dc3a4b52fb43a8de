-- uses: immigration_fact
WITH cities AS (
    SELECT
        state_code AS state_abbr,
        max(TRY_CAST(regexp_extract(male_population, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)) AS males,
        max(TRY_CAST(regexp_extract(female_population, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT))
            AS females,
        max(TRY_CAST(regexp_extract(median_age, '^[[:space:]]*([+-]?[0-9]+([.][0-9]+)?)[[:space:]]*$', 1) AS DOUBLE))
            AS age
    FROM city_demographics
    WHERE city IS NOT NULL AND state_code IS NOT NULL
    GROUP BY city, state_code
), residents AS (
    SELECT
        state_abbr, sum(females) / (sum(males) + sum(females)) AS resident_female_share,
        sum(age * males + age * females) / (sum(males) + sum(females)) AS resident_age
    FROM cities
    WHERE males > 0 AND females > 0 AND age > 0
    GROUP BY state_abbr
), visitors AS (
    SELECT
        State AS state_abbr, gender, year(arrival_date) - birth_year AS age,
        CASE visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' ELSE 'Unknown' END AS visa_for
    FROM immigration_fact
    WHERE State <> 'NA'
)
SELECT
    state_abbr, visa_for, count(*) AS arrivals,
    avg((gender = 'F')::INT) FILTER (gender IN ('F', 'M')) AS visitor_female_share, resident_female_share,
    (quantile_disc(age, 0.5) FILTER (age BETWEEN 0 AND 120))::INT AS visitor_age, resident_age
FROM visitors JOIN residents USING (state_abbr)
GROUP BY ALL
