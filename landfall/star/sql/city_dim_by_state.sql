-- uses: city_figures
SELECT DISTINCT c.city, state_abbr, code AS iata_code, median_age, total_population, foreign_born
FROM city_figures c
JOIN iata_cities i ON i.city = c.city AND i.state = state_abbr
WHERE code IS NOT NULL
