-- uses: build_lake
SELECT
    table_name,
    coalesce(sum(b.row_count), 0)::BIGINT AS row_count,
    count(b.row_count) AS partition_count,
    coalesce(max(b.row_count), 0) AS largest_partition
FROM (VALUES ('immigrant'), ('airport'), ('city')) names (table_name)
LEFT JOIN build_lake b USING (table_name)
GROUP BY table_name
