-- uses: dated_arrivals
SELECT country_code, port, destination, count(*) AS records_estimate
FROM (SELECT TRY_CAST(trunc(i94cit) AS BIGINT) AS country_code, port, i94addr AS destination FROM dated_arrivals)
WHERE country_code IS NOT NULL AND port IS NOT NULL AND destination IS NOT NULL
GROUP BY country_code, port, destination
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
