-- uses: immigration_fact, immigrant_dim, airport_dim, city_dim
SELECT table_name, partition_value, count(*) AS row_count
FROM (
    SELECT 'immigration' AS table_name, iata_code AS partition_value FROM immigration_fact
    UNION ALL SELECT 'immigrant', country_of_origin FROM immigrant_dim
    UNION ALL SELECT 'airport', iata_code FROM airport_dim
    UNION ALL SELECT 'city', city FROM city_dim
)
GROUP BY table_name, partition_value
