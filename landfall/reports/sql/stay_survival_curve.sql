-- uses: visits
WITH stays AS (
    SELECT
        visa_type,
        coalesce(departure_date <= DATE '2016-12-31', false) AS has_ended,
        (if(has_ended, departure_date, DATE '2016-12-31') - arrival_date)::INT AS stay_days,
        count(*) AS n
    FROM visits
    WHERE arrival_date <= DATE '2016-12-31'
    GROUP BY visa_type, arrival_date, departure_date
), steps AS (
    SELECT
        visa_type,
        stay_days,
        (SELECT sum(n) FROM stays o WHERE o.visa_type = s.visa_type AND o.stay_days >= s.stay_days)::BIGINT AS at_risk,
        sum(n)::BIGINT AS ended
    FROM stays s
    WHERE has_ended
    GROUP BY visa_type, stay_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY visa_type ORDER BY stay_days) AS survival FROM steps
