SELECT
    cicid,
    i94visa,
    CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' ELSE 'Unknown' END AS visa_for
FROM arrivals
