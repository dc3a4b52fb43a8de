-- uses: cleaned_records, revised_facts
WITH days AS (
    SELECT last_day(DATE '2016-01-01' + to_months(range::INT)) AS as_of FROM range(18)
), known AS (
    SELECT DISTINCT * EXCLUDE (i94mon, exact_id, exact_number)
    FROM cleaned_records
    JOIN days ON as_of >= make_date(2016, if(i94mon IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11), i94mon, 12)::INT, 1)
), winners AS (
    SELECT * EXCLUDE (revision_id, received_on)
    FROM revised_facts JOIN days ON as_of >= received_on
    WHERE cicid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, cicid ORDER BY received_on DESC, revision_id DESC) = 1
)
SELECT
    as_of, iata_code, date_trunc('month', arrival_date)::DATE AS arrival_month,
    count(*) AS facts, count(*) FILTER (departure_date IS NULL) AS open_stays
FROM (FROM known ANTI JOIN winners USING (as_of, cicid) UNION ALL BY NAME FROM winners)
GROUP BY ALL
