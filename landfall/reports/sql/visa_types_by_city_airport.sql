-- uses: immigration_fact, city_dim
SELECT
    city, state_abbr, iata_code, visa_type, count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY city, state_abbr, iata_code) AS share
FROM (SELECT DISTINCT city, state_abbr, iata_code FROM city_dim)
JOIN immigration_fact USING (iata_code)
GROUP BY city, state_abbr, iata_code, visa_type
