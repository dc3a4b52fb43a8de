WITH pieces AS (
    SELECT line_no, regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS pieces
    FROM demographics_csv
    WHERE trim(line, ' ') <> '' AND NOT starts_with(line, 'City;')
), unquoted AS (
    SELECT line_no, [nullif(if(p LIKE '"%"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields
    FROM pieces
)
SELECT
    line_no,
    fields[1] AS "city",
    fields[2] AS "state",
    fields[3] AS "median_age",
    fields[4] AS "male_population",
    fields[5] AS "female_population",
    fields[6] AS "total_population",
    fields[7] AS "number_of_veterans",
    fields[8] AS "foreign_born",
    fields[9] AS "average_household_size",
    fields[10] AS "state_code",
    fields[11] AS "race",
    fields[12] AS "count",
    len(fields)::INT AS field_count
FROM unquoted
