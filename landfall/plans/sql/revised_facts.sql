SELECT
    TRY_CAST(trunc(cicid) AS INT) AS cicid,
    TRY_CAST(trunc(i94cit) AS INT) AS country_code,
    nullif(trim(i94port, ' '), '') AS iata_code,
    i94mode AS i94model,
    coalesce(i94addr, 'NA') AS State,
    CASE WHEN trunc(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + trunc(arrdate)::INT END
        AS arrival_date,
    CASE WHEN trunc(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + trunc(depdate)::INT END
        AS departure_date,
    coalesce(nullif(i94visa, 'NaN'), 0) AS visa,
    coalesce(visatype, 'NA') AS visa_type,
    coalesce(airline, 'NA') AS airline,
    coalesce(fltno, 'NA') AS flight_number,
    coalesce(gender, 'NA') AS gender,
    TRY_CAST(trunc(biryear) AS INT) AS birth_year,
    coalesce(occup, 'NA') AS occupation,
    coalesce(insnum, 'NA') AS ins_number,
    coalesce(TRY_CAST(coalesce(nullif(admnum, 'NaN'), 0) AS FLOAT), sign(admnum) * 'Infinity'::FLOAT)
        AS admission_number,
    revision_id,
    received_on
FROM arrival_revisions
