-- uses: dated_arrivals
WITH gaps AS (
    SELECT *, arrival_date - lag(arrival_date) OVER (PARTITION BY admission_number ORDER BY arrival_date) AS gap
    FROM (SELECT DISTINCT TRY_CAST(trunc(admnum) AS BIGINT) AS admission_number, arrival_date FROM dated_arrivals)
    WHERE admission_number > 0 AND arrival_date IS NOT NULL
)
SELECT
    admission_number, count(*) AS trips, min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival,
    min(gap)::INT AS min_gap_days, max(gap)::INT AS max_gap_days
FROM gaps
GROUP BY admission_number
HAVING count(*) > 1
