-- uses: immigrant_dim
SELECT
    port_of_entry,
    (row_number() OVER (PARTITION BY port_of_entry ORDER BY count(*) DESC, country_of_origin))::INT AS place,
    country_of_origin,
    count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY port_of_entry) AS share
FROM immigrant_dim
WHERE port_of_entry IS NOT NULL AND country_of_origin IS NOT NULL
GROUP BY port_of_entry, country_of_origin
QUALIFY place <= 5
