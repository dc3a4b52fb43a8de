-- uses: dated_arrivals
SELECT port, window_start, count(*) AS records, count(*) FILTER (i94visa = 3) AS students
FROM (SELECT port, i94visa, arrival_date - unnest(range(7))::INT AS window_start FROM dated_arrivals)
WHERE port IS NOT NULL AND window_start >= DATE '0001-01-01'
GROUP BY port, window_start
