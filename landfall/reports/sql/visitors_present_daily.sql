-- uses: visits
SELECT
    State AS destination,
    calendar_date,
    count(*) FILTER (arrival_date = calendar_date) AS arrived,
    count(*) FILTER (departure_date = calendar_date) AS departed,
    count(*) FILTER (arrival_date <= calendar_date AND coalesce(departure_date > calendar_date, true)) AS present
FROM (
    SELECT State, arrival_date, departure_date, DATE '2016-01-01' + unnest(range(366))::INT AS calendar_date FROM visits
)
GROUP BY State, calendar_date
