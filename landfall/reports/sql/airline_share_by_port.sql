-- uses: immigration_fact
WITH shares AS (
    SELECT iata_code, airline, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY iata_code) AS share
    FROM immigration_fact
    WHERE i94model = 1 AND iata_code IS NOT NULL AND airline <> 'NA'
    GROUP BY iata_code, airline
)
SELECT
    iata_code, sum(n)::BIGINT AS arrivals, count(*) AS airlines, first(airline ORDER BY n DESC, airline) AS top_airline,
    max(share) AS top_share, sum(share * share) AS concentration
FROM shares
GROUP BY iata_code
