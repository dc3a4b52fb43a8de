WITH numbers AS (
    SELECT i94mon, column_name, nullif(cell, 'NaN') AS number
    FROM arrivals UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        cicid, i94yr, i94cit, i94res, arrdate, i94mode, depdate, i94bir, i94visa, "count", biryear, admnum
    ))
), texts AS (
    SELECT i94mon, column_name, cell
    FROM arrivals UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        i94port, i94addr, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, dtaddto,
        gender, insnum, airline, fltno, visatype
    ))
)
SELECT
    i94mon, column_name, count(*) AS records, count(*) - count(number) AS missing,
    count(DISTINCT number) AS distinct_values, min(number) AS min_value, max(number) AS max_value
FROM numbers
GROUP BY i94mon, column_name
UNION ALL
SELECT i94mon, column_name, count(*), count(*) - count(cell), count(DISTINCT cell), NULL, NULL
FROM texts
GROUP BY i94mon, column_name
