-- uses: cleaned_records
SELECT
    iata_code,
    coordinates,
    string_split(coordinates, ',')[1] AS coordinate_x,
    string_split(coordinates, ',')[2] AS coordinate_y,
    (SELECT count(*) FROM cleaned_records r WHERE r.iata_code = t.iata_code) AS records
FROM airports t
