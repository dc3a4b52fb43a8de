-- uses: cleaned_records, listed_countries
SELECT * EXCLUDE (i94mon, exact_id, exact_number, code)
FROM cleaned_records
JOIN listed_countries ON code = country_code
