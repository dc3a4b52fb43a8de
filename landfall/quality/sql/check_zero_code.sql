-- uses: immigration_fact
SELECT 'zero_code' AS check_name, count(*) AS violations, count(*) = 0 AS passed
FROM immigration_fact
WHERE TRY_CAST(regexp_extract(iata_code, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) = 0
