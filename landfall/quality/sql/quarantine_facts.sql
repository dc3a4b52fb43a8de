-- uses: immigration_fact
SELECT * FROM (
    SELECT *, concat_ws(
        ',',
        CASE WHEN cicid IS NULL THEN 'null_key' END,
        CASE WHEN regexp_full_match(iata_code, '[[:space:]]*[+-]?0+[[:space:]]*') THEN 'zero_code' END,
        CASE WHEN arrival_date IS NULL THEN 'no_arrival_date' END,
        CASE WHEN departure_date < arrival_date THEN 'departs_before_arrival' END
    ) AS reasons
    FROM immigration_fact
)
WHERE reasons <> ''
