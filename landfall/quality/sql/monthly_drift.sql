-- uses: immigration_fact
WITH dated AS (
    SELECT date_trunc('month', arrival_date)::DATE AS period, iata_code, country_code::VARCHAR AS country_code,
        visa_type, State
    FROM immigration_fact
    WHERE arrival_date IS NOT NULL
), shares AS (
    SELECT period, column_name, cell, count(*) / sum(count(*)) OVER (PARTITION BY period, column_name) AS share
    FROM dated UNPIVOT INCLUDE NULLS (cell FOR column_name IN (iata_code, country_code, visa_type, State))
    GROUP BY period, column_name, cell
), earlier AS (
    SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM shares
)
SELECT
    coalesce(n.period, e.period) AS arrival_month,
    coalesce(n.column_name, e.column_name) AS column_name,
    sum(abs(coalesce(n.share, 0) - coalesce(e.share, 0))) / 2 AS distance,
    count(*) - count(e.share) AS new_values,
    count(*) - count(n.share) AS lost_values
FROM shares n
FULL JOIN earlier e ON n.period = e.period AND n.column_name = e.column_name AND n.cell IS NOT DISTINCT FROM e.cell
GROUP BY 1, 2
HAVING count(n.share) > 0 AND count(e.share) > 0
