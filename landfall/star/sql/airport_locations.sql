WITH pieces AS (
    SELECT *, string_split(coordinates, ',')[1] AS x, string_split(coordinates, ',')[2] AS y
    FROM airports
    WHERE regexp_full_match(iata_code, '[A-Z]{3}')
), positions AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(x, '^[[:space:]]*([+-]?[0-9]+([.][0-9]+)?)[[:space:]]*$', 1) AS DOUBLE) AS longitude,
        TRY_CAST(regexp_extract(y, '^[[:space:]]*([+-]?[0-9]+([.][0-9]+)?)[[:space:]]*$', 1) AS DOUBLE) AS latitude
    FROM pieces
)
SELECT iata_code, name AS airport_name, iso_region AS region, longitude, latitude
FROM positions
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY ident, name, iso_region, longitude, latitude) = 1
