SELECT * FROM arrivals WHERE i94port IS NOT NULL
