-- uses: immigration_fact, city_dim_by_state
SELECT
    city, state_abbr, count(DISTINCT c.iata_code) AS airport_codes, count(f.iata_code) AS arrivals,
    median_age, total_population,
    CASE WHEN total_population > 0 THEN 1000 * count(f.iata_code) / total_population END AS arrivals_per_1000,
    CASE WHEN total_population > 0 THEN foreign_born / total_population END AS foreign_born_share
FROM city_dim_by_state c
LEFT JOIN immigration_fact f ON f.iata_code = c.iata_code
GROUP BY city, state_abbr, median_age, total_population, foreign_born
