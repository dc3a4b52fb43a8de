-- uses: immigrant_dim, city_dim_by_state
SELECT
    country_of_origin, visa_for, count(*) AS arrivals, count(city) AS located,
    avg(total_population) AS mean_population, avg(median_age) AS mean_median_age,
    avg(foreign_born / total_population) AS mean_foreign_born_share
FROM immigrant_dim
LEFT JOIN (
    SELECT * FROM city_dim_by_state
    WHERE total_population > 0 AND median_age IS NOT NULL AND foreign_born IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY total_population DESC, city, state_abbr) = 1
) ON iata_code = port_of_entry
GROUP BY country_of_origin, visa_for
