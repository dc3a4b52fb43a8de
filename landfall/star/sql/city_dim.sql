SELECT DISTINCT
    d.city, d.state, d.state_code AS state_abbr, i.code AS iata_code, i.name AS airport_name,
    d.median_age, d.total_population, d.foreign_born
FROM city_demographics d
JOIN iata_cities i ON i.city = d.city
WHERE d.city <> '' AND i.code IS NOT NULL
