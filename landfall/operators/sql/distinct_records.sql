SELECT DISTINCT * FROM arrivals
