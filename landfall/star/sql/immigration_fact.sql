-- uses: cleaned_records
SELECT DISTINCT * EXCLUDE (i94mon, exact_id, exact_number) FROM cleaned_records
