-- uses: newest_versions
SELECT * FROM newest_versions
