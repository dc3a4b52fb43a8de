-- uses: cleaned_records, immigration_fact, immigrant_dim, listed_countries
SELECT
    iata_code,
    count(*) FILTER (stage = 'raw') AS raw_rows,
    count(*) FILTER (stage = 'fact') AS fact_rows,
    raw_rows - fact_rows AS repeats_removed,
    count(*) FILTER (stage = 'lost') AS facts_without_origin,
    count(*) FILTER (stage = 'immigrant') AS immigrant_rows
FROM (
    SELECT iata_code, 'raw' AS stage FROM cleaned_records
    UNION ALL SELECT iata_code, 'fact' FROM immigration_fact
    UNION ALL SELECT iata_code, 'lost' FROM immigration_fact ANTI JOIN listed_countries ON code = country_code
    UNION ALL SELECT port_of_entry, 'immigrant' FROM immigrant_dim
)
GROUP BY iata_code
