SELECT * REPLACE (
    coalesce(nullif("i94yr", 'NaN'), 0) AS "i94yr",
    coalesce(nullif("i94visa", 'NaN'), 0) AS "i94visa",
    coalesce(nullif("count", 'NaN'), 0) AS "count",
    coalesce(nullif("admnum", 'NaN'), 0) AS "admnum",
    coalesce(i94addr, 'NA') AS i94addr,
    coalesce(dtadfile, 'NA') AS dtadfile,
    coalesce(visapost, 'NA') AS visapost,
    coalesce(occup, 'NA') AS occup,
    coalesce(entdepa, 'NA') AS entdepa,
    coalesce(entdepd, 'NA') AS entdepd,
    coalesce(entdepu, 'NA') AS entdepu,
    coalesce(matflag, 'NA') AS matflag,
    coalesce(dtaddto, 'NA') AS dtaddto,
    coalesce(gender, 'NA') AS gender,
    coalesce(insnum, 'NA') AS insnum,
    coalesce(airline, 'NA') AS airline,
    coalesce(fltno, 'NA') AS fltno,
    coalesce(visatype, 'NA') AS visatype
)
FROM arrivals
