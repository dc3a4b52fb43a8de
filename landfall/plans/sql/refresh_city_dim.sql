-- uses: city_dim, read_demographics_csv, cleaned_records
WITH released AS (
    SELECT DISTINCT
        d.city, d.state, d.state_code AS state_abbr, i.code AS iata_code, i.name AS airport_name,
        d.median_age, d.total_population, d.foreign_born
    FROM read_demographics_csv d
    JOIN iata_cities i ON i.city = d.city
    WHERE d.city <> '' AND i.code IS NOT NULL
), changes AS (
    SELECT *, 'kept' AS change FROM (FROM city_dim INTERSECT FROM released)
    UNION ALL
    SELECT *, 'added' FROM (FROM released EXCEPT FROM city_dim)
    UNION ALL
    SELECT *, 'removed' FROM (FROM city_dim EXCEPT FROM released)
)
SELECT *, (SELECT count(*) FROM cleaned_records r WHERE r.iata_code = t.iata_code) AS records FROM changes t
