-- uses: immigrant_dim
SELECT
    grouping(country_of_origin, port_of_entry, visa_for, gender)::INT AS summed_over,
    country_of_origin, port_of_entry, visa_for, gender, count(*) AS arrivals
FROM immigrant_dim
GROUP BY CUBE (country_of_origin, port_of_entry, visa_for, gender)
HAVING count(*) > 0
