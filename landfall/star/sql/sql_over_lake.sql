-- uses: immigration_fact, airport_dim
SELECT region, visa_type, count(*) AS arrivals, count(DISTINCT iata_code) AS ports
FROM immigration_fact
JOIN (SELECT DISTINCT iata_code, region FROM airport_dim WHERE region IS NOT NULL) USING (iata_code)
GROUP BY region, visa_type
