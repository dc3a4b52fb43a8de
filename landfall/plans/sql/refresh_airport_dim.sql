-- uses: airport_dim, read_airport_csv
WITH released AS (
    SELECT DISTINCT
        name AS airport_name,
        iso_region AS region,
        municipality AS muncipality,
        iata_code,
        string_split(coordinates, ',')[1] AS coordinate_x,
        string_split(coordinates, ',')[2] AS coordinate_y
    FROM read_airport_csv
    WHERE regexp_matches(iata_code, '^[A-Z]')
)
SELECT *, 'kept' AS change FROM (FROM airport_dim INTERSECT FROM released)
UNION ALL
SELECT *, 'added' FROM (FROM released EXCEPT FROM airport_dim)
UNION ALL
SELECT *, 'removed' FROM (FROM airport_dim EXCEPT FROM released)
