SELECT * FROM arrivals WHERE regexp_matches(i94port, '^[A-Z]')
