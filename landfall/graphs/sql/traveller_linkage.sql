WITH RECURSIVE trips AS (
    SELECT DISTINCT TRY_CAST(trunc(admnum) AS BIGINT) AS number, insnum FROM arrivals WHERE number > 0
), links AS (
    SELECT DISTINCT a.number AS a, b.number AS b
    FROM trips a JOIN trips b ON a.insnum = b.insnum
    WHERE a.insnum NOT IN ('', 'NA')
), reached (number, other) AS (
    SELECT number, number FROM trips
    UNION
    SELECT number, b FROM reached JOIN links ON a = other
)
SELECT number AS admission_number, min(other) AS traveller_id, count(DISTINCT other) AS linked_numbers
FROM reached
GROUP BY number
