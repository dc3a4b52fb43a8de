-- uses: revised_facts
SELECT * FROM revised_facts
WHERE cicid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY received_on DESC, revision_id DESC) = 1
