SELECT * FROM arrivals WHERE NOT isnan(cicid) AND NOT isnan(i94cit) AND i94port IS NOT NULL AND NOT isnan(arrdate)
