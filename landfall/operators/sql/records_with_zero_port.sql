SELECT * FROM arrivals
WHERE TRY_CAST(regexp_extract(i94port, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) = 0
