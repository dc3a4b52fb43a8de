-- uses: immigration_fact, airport_locations, airport_distances
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT iata_code AS a, other_code AS b FROM airport_distances WHERE km <= 50
), reached (iata_code, other) AS (
    SELECT iata_code, iata_code FROM airport_locations
    UNION
    SELECT iata_code, b FROM reached JOIN neighbours ON a = other
)
SELECT iata_code, min(other) AS area_code, count(*) AS area_airports, coalesce(sum(n), 0)::BIGINT AS area_arrivals
FROM reached
LEFT JOIN (SELECT iata_code AS other, count(*) AS n FROM immigration_fact GROUP BY ALL) USING (other)
GROUP BY iata_code
