-- uses: converted_dates
SELECT * FROM converted_dates
