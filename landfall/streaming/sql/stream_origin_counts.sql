-- uses: immigrant_dim
SELECT country_of_origin, visa_for, date_trunc('month', arrival_date)::DATE AS arrival_month, count(*) AS arrivals
FROM immigrant_dim
GROUP BY ALL
