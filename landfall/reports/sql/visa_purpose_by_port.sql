-- uses: immigrant_dim
SELECT
    port_of_entry, visa_for, count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY port_of_entry) AS share
FROM immigrant_dim
GROUP BY port_of_entry, visa_for
