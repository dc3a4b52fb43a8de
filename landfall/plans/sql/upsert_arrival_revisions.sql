-- uses: immigration_fact, newest_versions
SELECT * FROM immigration_fact WHERE cicid IS NULL OR cicid NOT IN (SELECT cicid FROM newest_versions)
UNION ALL
SELECT * EXCLUDE (revision_id, received_on) FROM newest_versions
