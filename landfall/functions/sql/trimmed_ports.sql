SELECT cicid, i94port, trim(i94port, ' ') AS port FROM arrivals
