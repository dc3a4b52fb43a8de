-- uses: immigration_fact, airport_distances
SELECT
    iata_code, count(*) AS ports_in_reach, sum(n)::BIGINT AS arrivals_in_reach,
    first(other_code ORDER BY km, other_code) AS nearest_port, min(km) AS nearest_km
FROM airport_distances
JOIN (SELECT iata_code AS other_code, count(*) AS n FROM immigration_fact GROUP BY ALL) USING (other_code)
WHERE km <= 300
GROUP BY iata_code
