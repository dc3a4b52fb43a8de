-- uses: immigration_fact
SELECT cicid, count(*) AS facts, concat_ws(
    ',',
    CASE WHEN count(DISTINCT [country_code]) > 1 THEN 'country_code' END,
    CASE WHEN count(DISTINCT [iata_code]) > 1 THEN 'iata_code' END,
    CASE WHEN count(DISTINCT [i94model]) > 1 THEN 'i94model' END,
    CASE WHEN count(DISTINCT [State]) > 1 THEN 'State' END,
    CASE WHEN count(DISTINCT [arrival_date]) > 1 THEN 'arrival_date' END,
    CASE WHEN count(DISTINCT [departure_date]) > 1 THEN 'departure_date' END,
    CASE WHEN count(DISTINCT [visa]) > 1 THEN 'visa' END,
    CASE WHEN count(DISTINCT [visa_type]) > 1 THEN 'visa_type' END,
    CASE WHEN count(DISTINCT [airline]) > 1 THEN 'airline' END,
    CASE WHEN count(DISTINCT [flight_number]) > 1 THEN 'flight_number' END,
    CASE WHEN count(DISTINCT [gender]) > 1 THEN 'gender' END,
    CASE WHEN count(DISTINCT [birth_year]) > 1 THEN 'birth_year' END,
    CASE WHEN count(DISTINCT [occupation]) > 1 THEN 'occupation' END,
    CASE WHEN count(DISTINCT [ins_number]) > 1 THEN 'ins_number' END,
    CASE WHEN count(DISTINCT [admission_number]) > 1 THEN 'admission_number' END
) AS differing_columns
FROM immigration_fact
WHERE cicid IS NOT NULL
GROUP BY cicid
HAVING count(*) > 1
