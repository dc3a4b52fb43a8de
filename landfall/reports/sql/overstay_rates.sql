-- uses: dated_arrivals
WITH visits AS (
    SELECT
        TRY_CAST(trunc(i94cit) AS BIGINT) AS country_code,
        coalesce(visatype, 'NA') AS visa_type,
        CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND dtaddto[5:8] <> '0000'
            THEN TRY_CAST(concat_ws('-', dtaddto[5:8], dtaddto[1:2], dtaddto[3:4]) AS DATE) END AS admitted_until,
        CASE WHEN departure_date <= DATE '2017-06-30' THEN departure_date END AS departed
    FROM (SELECT DISTINCT * FROM dated_arrivals)
)
SELECT
    country_code, visa_type, count(*) AS due, count(*) FILTER (departed > admitted_until) AS left_late,
    count(*) - count(departed) AS no_departure, (left_late + no_departure) / due AS overstay_rate
FROM visits
WHERE admitted_until < DATE '2017-06-30'
GROUP BY country_code, visa_type
