SELECT * FROM arrivals ORDER BY cicid NULLS FIRST
