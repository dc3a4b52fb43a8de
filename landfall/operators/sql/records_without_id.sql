SELECT * FROM arrivals WHERE cicid IS NULL
