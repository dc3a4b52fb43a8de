-- uses: immigration_fact
WITH given AS (
    SELECT
        country_code, nullif(iata_code, 'NA') AS iata_code, nullif(State, 'NA') AS State,
        nullif(visa_type, 'NA') AS visa_type, nullif(airline, 'NA') AS airline, nullif(gender, 'NA') AS gender
    FROM immigration_fact
), patterns AS (
    SELECT
        country_code, iata_code, State, visa_type, airline, gender,
        (6 - bit_count(grouping(country_code, iata_code, State, visa_type, airline, gender)))::INT AS pattern_size,
        count(*) AS arrivals
    FROM given
    GROUP BY CUBE (country_code, iata_code, State, visa_type, airline, gender)
)
SELECT *, arrivals / (SELECT count(*) FROM given) AS support
FROM patterns
WHERE pattern_size > 0
    AND pattern_size = list_count([country_code::VARCHAR, iata_code, State, visa_type, airline, gender])
    AND 500 * arrivals >= (SELECT count(*) FROM given)
