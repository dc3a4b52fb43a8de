-- uses: immigration_fact
WITH bound AS (
    SELECT iata_code, State, NOT list_contains(own_states, State) AS travels_on, count(*) AS n
    FROM immigration_fact
    JOIN (SELECT code, list(state) AS own_states FROM iata_cities WHERE state IS NOT NULL GROUP BY code)
        ON code = iata_code
    WHERE State <> 'NA'
    GROUP BY ALL
)
SELECT
    iata_code,
    sum(n)::BIGINT AS arrivals,
    coalesce(sum(n) FILTER (travels_on), 0)::BIGINT AS onward,
    onward / sum(n) AS onward_share,
    first(State ORDER BY n DESC, State) FILTER (travels_on) AS top_onward_state
FROM bound
GROUP BY iata_code
