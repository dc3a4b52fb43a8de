-- uses: immigration_fact, newest_versions
WITH compared AS (
    SELECT DISTINCT cicid, unnest([
        CASE WHEN f.country_code IS DISTINCT FROM v.country_code THEN 'country_code' END,
        CASE WHEN f.iata_code IS DISTINCT FROM v.iata_code THEN 'iata_code' END,
        CASE WHEN f.i94model IS DISTINCT FROM v.i94model THEN 'i94model' END,
        CASE WHEN f.State IS DISTINCT FROM v.State THEN 'State' END,
        CASE WHEN f.arrival_date IS DISTINCT FROM v.arrival_date THEN 'arrival_date' END,
        CASE WHEN f.departure_date IS DISTINCT FROM v.departure_date THEN 'departure_date' END,
        CASE WHEN f.visa IS DISTINCT FROM v.visa THEN 'visa' END,
        CASE WHEN f.visa_type IS DISTINCT FROM v.visa_type THEN 'visa_type' END,
        CASE WHEN f.airline IS DISTINCT FROM v.airline THEN 'airline' END,
        CASE WHEN f.flight_number IS DISTINCT FROM v.flight_number THEN 'flight_number' END,
        CASE WHEN f.gender IS DISTINCT FROM v.gender THEN 'gender' END,
        CASE WHEN f.birth_year IS DISTINCT FROM v.birth_year THEN 'birth_year' END,
        CASE WHEN f.occupation IS DISTINCT FROM v.occupation THEN 'occupation' END,
        CASE WHEN f.ins_number IS DISTINCT FROM v.ins_number THEN 'ins_number' END,
        CASE WHEN f.admission_number IS DISTINCT FROM v.admission_number THEN 'admission_number' END
    ]) AS changed
    FROM newest_versions v
    JOIN immigration_fact f USING (cicid)
)
SELECT
    date_trunc('month', received_on)::DATE AS received_month,
    coalesce(changed, if(cicid IN (SELECT cicid FROM compared), 'unchanged', 'inserted')) AS effect,
    count(*) AS records
FROM newest_versions
LEFT JOIN (SELECT * FROM compared WHERE changed IS NOT NULL) USING (cicid)
GROUP BY 1, 2
