SELECT
    *,
    nullif(trim(i94port, ' '), '') AS port,
    CASE WHEN trunc(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + trunc(arrdate)::INT END
        AS arrival_date,
    CASE WHEN trunc(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + trunc(depdate)::INT END
        AS departure_date
FROM arrivals
