-- uses: immigration_fact
SELECT * FROM immigration_fact
WHERE arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date >= arrival_date)
