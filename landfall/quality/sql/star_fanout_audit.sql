-- uses: immigration_fact, airport_dim, city_dim
SELECT *, facts * greatest(airport_rows, 1) * greatest(city_rows, 1) AS combined_rows
FROM (
    SELECT
        f.iata_code,
        count(*) AS facts,
        (SELECT count(*) FROM airport_dim a WHERE a.iata_code = f.iata_code) AS airport_rows,
        (SELECT count(*) FROM city_dim c WHERE c.iata_code = f.iata_code) AS city_rows
    FROM immigration_fact f
    GROUP BY f.iata_code
)
WHERE airport_rows > 1 OR city_rows > 1
