-- uses: immigration_fact
WITH counts AS (
    SELECT iata_code, arrival_date, count(*) AS n
    FROM immigration_fact
    WHERE iata_code IS NOT NULL AND year(arrival_date) = 2016
    GROUP BY ALL
), series AS (
    SELECT iata_code, arrival_date, coalesce(n, 0) AS arrivals
    FROM (
        SELECT iata_code, DATE '2016-01-01' + unnest(range(366))::INT AS arrival_date
        FROM (SELECT DISTINCT iata_code FROM counts)
    )
    LEFT JOIN counts USING (iata_code, arrival_date)
)
SELECT
    *,
    CASE WHEN count(*) OVER recent = 7 THEN avg(arrivals) OVER recent END AS mean_7_days,
    CASE WHEN count(*) OVER past = 28 THEN avg(arrivals) OVER past END AS baseline,
    count(*) OVER past = 28 AND arrivals >= 10 AND 28 * arrivals > 3 * sum(arrivals) OVER past AS surge
FROM series
WINDOW
    recent AS (PARTITION BY iata_code ORDER BY arrival_date ROWS 6 PRECEDING),
    past AS (PARTITION BY iata_code ORDER BY arrival_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
