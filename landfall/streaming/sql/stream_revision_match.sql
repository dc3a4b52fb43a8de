-- uses: dated_arrivals, dated_revisions
SELECT
    revision_id, arrival_date, r.cicid, (received_on - arrival_date)::INT AS days_after,
    bool_or(r.departure_date IS DISTINCT FROM a.departure_date) AS departure_changed
FROM dated_revisions r
JOIN dated_arrivals a ON TRY_CAST(trunc(a.cicid) AS BIGINT) = r.cicid
WHERE received_on - arrival_date BETWEEN 0 AND 90
GROUP BY ALL
