SELECT * FROM arrivals
WHERE COLUMNS(*) IS NOT NULL
    AND NOT isnan(greatest(cicid, i94yr, i94mon, i94cit, i94res, arrdate, i94mode, depdate, i94bir, i94visa, "count",
        biryear, admnum))
