SELECT * FROM arrivals WHERE i94mon = 12
