-- uses: cleaned_records
SELECT DISTINCT * EXCLUDE (i94mon, exact_id, exact_number) REPLACE (exact_id AS cicid, exact_number AS admission_number)
FROM cleaned_records
