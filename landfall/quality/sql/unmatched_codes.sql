-- uses: immigration_fact, airport_dim, city_dim, listed_countries
SELECT link, code, count(*) AS facts, count(*) / (SELECT count(*) FROM immigration_fact) AS share
FROM (
    SELECT 'airport' AS link, iata_code AS code FROM immigration_fact ANTI JOIN airport_dim USING (iata_code)
    UNION ALL
    SELECT 'city', iata_code FROM immigration_fact ANTI JOIN city_dim USING (iata_code)
    UNION ALL
    SELECT 'country', country_code::VARCHAR FROM immigration_fact ANTI JOIN listed_countries ON code = country_code
)
GROUP BY link, code
