SELECT
    cicid, i94cit, biryear, admnum,
    TRY_CAST(trunc(cicid) AS INT) AS record_id,
    TRY_CAST(trunc(i94cit) AS INT) AS country_code,
    TRY_CAST(trunc(biryear) AS INT) AS birth_year,
    coalesce(TRY_CAST(admnum AS FLOAT), sign(admnum) * 'Infinity'::FLOAT) AS admission_number
FROM arrivals
