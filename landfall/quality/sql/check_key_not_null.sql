-- uses: immigration_fact
SELECT 'key_not_null' AS check_name, count(*) AS violations, count(*) = 0 AS passed
FROM immigration_fact
WHERE cicid IS NULL
