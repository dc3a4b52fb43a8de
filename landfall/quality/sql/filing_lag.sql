-- uses: dated_arrivals
WITH filed AS (
    SELECT port, arrival_date, CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile >= '0001'
        THEN TRY_CAST(concat_ws('-', dtadfile[1:4], dtadfile[5:6], dtadfile[7:8]) AS DATE) - arrival_date
    END AS days
    FROM (SELECT DISTINCT * FROM dated_arrivals)
    WHERE arrival_date IS NOT NULL
)
SELECT
    port, date_trunc('month', arrival_date)::DATE AS arrival_month, count(*) AS records,
    count(*) - count(days) AS undated, count(*) FILTER (days > 7) AS late, avg(days) AS mean_lag,
    max(days)::INT AS max_lag
FROM filed
GROUP BY port, arrival_month
