-- uses: immigration_fact, listed_countries, airport_locations, city_dim_by_state
SELECT
    f.*, country_of_origin, airport_name, longitude, latitude, city AS port_city, state_abbr AS port_state,
    total_population, foreign_born
FROM immigration_fact f
LEFT JOIN (SELECT code, min(country) AS country_of_origin FROM listed_countries GROUP BY code) ON code = country_code
LEFT JOIN airport_locations a ON a.iata_code = f.iata_code
LEFT JOIN (
    SELECT * FROM city_dim_by_state
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY total_population DESC NULLS LAST, city, state_abbr) = 1
) c ON c.iata_code = f.iata_code
