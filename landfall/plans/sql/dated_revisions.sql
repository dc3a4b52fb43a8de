SELECT DISTINCT
    TRY_CAST(trunc(cicid) AS BIGINT) AS cicid,
    revision_id,
    received_on,
    CASE WHEN trunc(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + trunc(depdate)::INT END
        AS departure_date,
    i94addr AS destination
FROM arrival_revisions
