-- uses: dated_arrivals, traveller_linkage
WITH days AS (
    SELECT DISTINCT traveller_id, day
    FROM dated_arrivals
    JOIN traveller_linkage ON admission_number = TRY_CAST(trunc(admnum) AS BIGINT)
    JOIN (SELECT DATE '2016-01-01' + range::INT AS day FROM range(366))
        ON day BETWEEN arrival_date AND if(departure_date >= arrival_date, departure_date, arrival_date)
), spells AS (
    SELECT traveller_id, count(*) AS length
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY traveller_id ORDER BY day))::INT AS spell FROM days)
    GROUP BY traveller_id, spell
)
SELECT traveller_id, sum(length)::INT AS days_present, count(*)::INT AS spells, max(length)::INT AS longest_spell_days
FROM spells
GROUP BY traveller_id
