SELECT
    city,
    state_code AS state_abbr,
    max(TRY_CAST(regexp_extract(median_age, '^[[:space:]]*([+-]?[0-9]+([.][0-9]+)?)[[:space:]]*$', 1) AS DOUBLE))
        AS median_age,
    max(TRY_CAST(regexp_extract(total_population, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT))
        AS total_population,
    max(TRY_CAST(regexp_extract(foreign_born, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT))
        AS foreign_born
FROM city_demographics
WHERE city IS NOT NULL AND state_code IS NOT NULL
GROUP BY city, state_code
