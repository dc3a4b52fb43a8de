-- uses: immigration_fact
SELECT
    State AS destination,
    date_trunc('month', arrival_date)::DATE AS arrival_month,
    count(*) FILTER (i94model = 1) AS by_air,
    count(*) FILTER (i94model = 2) AS by_sea,
    count(*) FILTER (i94model = 3) AS by_land,
    count(*) - by_air - by_sea - by_land AS by_other,
    count(*) AS arrivals
FROM immigration_fact
GROUP BY destination, arrival_month
