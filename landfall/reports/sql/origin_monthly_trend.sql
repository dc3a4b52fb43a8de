-- uses: immigrant_dim
WITH months AS (
    SELECT country_of_origin, make_date(2016, m, 1) AS arrival_month,
        count(*) FILTER (month(arrival_date) = m) AS arrivals
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM immigrant_dim)
    WHERE country_of_origin IS NOT NULL AND year(arrival_date) = 2016
    GROUP BY country_of_origin, m
)
SELECT
    *,
    (arrivals - lag(arrivals) OVER w) / nullif(lag(arrivals) OVER w, 0) AS growth,
    (sum(arrivals) OVER w)::BIGINT AS year_to_date
FROM months
WINDOW w AS (PARTITION BY country_of_origin ORDER BY arrival_month)
