WITH pieces AS (
    SELECT line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS pieces
    FROM airport_csv
    WHERE trim(line, ' ') <> '' AND NOT starts_with(line, 'ident,')
), unquoted AS (
    SELECT line_no, [nullif(if(p LIKE '"%"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields
    FROM pieces
)
SELECT
    line_no,
    fields[1] AS "ident",
    fields[2] AS "type",
    fields[3] AS "name",
    fields[4] AS "elevation_ft",
    fields[5] AS "continent",
    fields[6] AS "iso_country",
    fields[7] AS "iso_region",
    fields[8] AS "municipality",
    fields[9] AS "gps_code",
    fields[10] AS "iata_code",
    fields[11] AS "local_code",
    fields[12] AS "coordinates",
    len(fields)::INT AS field_count
FROM unquoted
