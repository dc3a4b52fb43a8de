SELECT DISTINCT code, country
FROM (
    SELECT TRY_CAST(regexp_extract(i94cit, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS code, country
    FROM country_codes
)
WHERE code IS NOT NULL
