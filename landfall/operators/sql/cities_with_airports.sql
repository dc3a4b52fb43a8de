-- uses: city_dim, cleaned_records
SELECT *, (SELECT count(*) FROM cleaned_records r WHERE r.iata_code = t.iata_code) AS records FROM city_dim t
