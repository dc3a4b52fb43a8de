SELECT
    number::FLOAT::DOUBLE::BIGINT AS stored_number, count(*) AS exact_numbers,
    min(number)::BIGINT AS lowest, max(number)::BIGINT AS highest
FROM (SELECT DISTINCT trunc(admnum) AS number FROM arrivals)
WHERE number > 0 AND number < 1e15
GROUP BY stored_number
HAVING count(*) > 1
