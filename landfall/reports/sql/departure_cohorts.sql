-- uses: visits
WITH cohorts AS (
    SELECT
        visa_type, date_trunc('month', arrival_date)::DATE AS arrival_month, months_later, count(*) AS cohort_size,
        count(*) FILTER (date_diff('month', arrival_date, departure_date) = months_later) AS departed
    FROM (SELECT *, unnest(range(13))::INT AS months_later FROM visits)
    GROUP BY visa_type, arrival_month, months_later
)
SELECT
    *, sum(departed) OVER (PARTITION BY visa_type, arrival_month ORDER BY months_later) / cohort_size AS departed_share
FROM cohorts
