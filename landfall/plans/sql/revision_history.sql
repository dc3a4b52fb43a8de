-- uses: dated_revisions
WITH daily AS (
    SELECT * FROM dated_revisions
    WHERE cicid IS NOT NULL
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY cicid, received_on)
), starts AS (
    SELECT * FROM daily
    WINDOW w AS (PARTITION BY cicid ORDER BY received_on)
    QUALIFY row_number() OVER w = 1
        OR departure_date IS DISTINCT FROM lag(departure_date) OVER w
        OR destination IS DISTINCT FROM lag(destination) OVER w
)
SELECT
    cicid, (row_number() OVER w)::INT AS version, revision_id, received_on AS valid_from,
    lead(received_on) OVER w AS valid_to, departure_date, destination
FROM starts
WINDOW w AS (PARTITION BY cicid ORDER BY received_on)
