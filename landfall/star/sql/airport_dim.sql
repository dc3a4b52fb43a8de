SELECT DISTINCT
    name AS airport_name,
    iso_region AS region,
    municipality AS muncipality,
    iata_code,
    string_split(coordinates, ',')[1] AS coordinate_x,
    string_split(coordinates, ',')[2] AS coordinate_y
FROM airports
WHERE regexp_matches(iata_code, '^[A-Z]')
