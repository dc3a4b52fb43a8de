-- uses: upsert_arrival_revisions, listed_countries
SELECT DISTINCT
    cicid, nullif(country, '') AS country_of_origin, iata_code AS port_of_entry, arrival_date, visa,
    CASE visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' ELSE 'Unknown' END AS visa_for,
    visa_type, gender, birth_year, occupation
FROM upsert_arrival_revisions
JOIN listed_countries ON code = country_code
