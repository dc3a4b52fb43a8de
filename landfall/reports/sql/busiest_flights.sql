-- uses: immigration_fact
WITH daily AS (
    SELECT iata_code, airline, flight_number, arrival_date, count(*) AS n
    FROM immigration_fact
    WHERE i94model = 1 AND iata_code IS NOT NULL AND arrival_date IS NOT NULL AND airline <> 'NA'
        AND flight_number <> 'NA'
    GROUP BY ALL
)
SELECT
    iata_code,
    (row_number() OVER (PARTITION BY iata_code ORDER BY sum(n) DESC, airline, flight_number))::INT AS place,
    airline, flight_number, sum(n)::BIGINT AS arrivals, count(*) AS days_flown,
    first(arrival_date ORDER BY n DESC, arrival_date) AS peak_date, max(n) AS peak_arrivals
FROM daily
GROUP BY iata_code, airline, flight_number
QUALIFY place <= 3
