-- uses: records_with_defaults
SELECT * REPLACE (
    CASE WHEN trunc(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + trunc(arrdate)::INT END AS arrdate,
    CASE WHEN trunc(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + trunc(depdate)::INT END AS depdate,
    trim(i94port, ' ') AS i94port
)
FROM records_with_defaults
