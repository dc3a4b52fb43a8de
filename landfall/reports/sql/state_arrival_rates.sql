-- uses: immigration_fact, city_figures
SELECT *, 1000 * arrivals / population AS arrivals_per_1000
FROM (
    SELECT
        state_abbr,
        count(*) AS cities,
        sum(total_population)::BIGINT AS population,
        sum(foreign_born) / sum(total_population) FILTER (foreign_born IS NOT NULL) AS foreign_born_share,
        (SELECT count(*) FROM immigration_fact WHERE State = state_abbr AND State <> 'NA') AS arrivals
    FROM city_figures
    WHERE total_population > 0
    GROUP BY state_abbr
)
