-- uses: dated_arrivals
SELECT cicid, arrdate, depdate, arrival_date, departure_date FROM dated_arrivals
