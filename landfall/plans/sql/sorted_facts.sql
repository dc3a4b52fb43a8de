-- uses: immigration_fact
SELECT rank() OVER (ORDER BY cicid NULLS FIRST) AS sort_position, * FROM immigration_fact ORDER BY sort_position
