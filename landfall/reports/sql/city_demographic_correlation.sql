-- uses: immigration_fact, city_dim_by_state, city_arrival_rates
WITH wanted AS (
    SELECT *, unnest(['median_age', 'total_population', 'foreign_born_share']) AS measure
    FROM (VALUES ('All', NULL), ('Business', 1), ('Pleasure', 2), ('Student', 3)) purposes (visa_for, code)
), visas AS (
    SELECT city, state_abbr, visa, count(*) AS n
    FROM city_dim_by_state JOIN immigration_fact USING (iata_code)
    GROUP BY ALL
), measures AS (
    SELECT
        city, state_abbr, unnest(['median_age', 'total_population', 'foreign_born_share']) AS measure,
        unnest([median_age, total_population::DOUBLE, foreign_born_share]) AS y
    FROM city_arrival_rates
), points AS (
    SELECT visa_for, w.measure, y, coalesce(sum(n) FILTER (code IS NULL OR visa = code), 0) AS x
    FROM wanted w
    LEFT JOIN measures m ON m.measure = w.measure AND y IS NOT NULL
    LEFT JOIN visas v ON v.city = m.city AND v.state_abbr = m.state_abbr
    GROUP BY visa_for, w.measure, m.city, m.state_abbr, y
)
SELECT
    visa_for, measure, count(y) AS cities,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM points
GROUP BY visa_for, measure
