WITH partitions AS (
    SELECT query_id, topic, partition_name,
        sum(greatest(end_offset - start_offset, 0))::BIGINT AS taken
    FROM ${partition_offsets}
    WHERE start_offset IS NOT NULL
    GROUP BY ALL
)
SELECT query_id, topic, count(*) AS partition_count, sum(taken)::BIGINT AS records,
    first(partition_name ORDER BY taken DESC, partition_name) AS busiest_partition,
    max(taken) AS busiest_records, busiest_records * partition_count / nullif(records, 0) AS skew
FROM partitions
GROUP BY query_id, topic
