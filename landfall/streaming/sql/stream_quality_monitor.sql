-- uses: cleaned_records
SELECT
    i94mon,
    count(*) AS records,
    count(*) - count(cicid) AS null_key,
    count(*) FILTER (regexp_full_match(iata_code, '[[:space:]]*[+-]?0+[[:space:]]*')) AS zero_code,
    count(*) - count(arrival_date) AS no_arrival_date,
    count(*) FILTER (departure_date < arrival_date) AS departs_before_arrival
FROM cleaned_records
GROUP BY i94mon
