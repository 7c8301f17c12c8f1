WITH steps AS (
    SELECT topic, partition_id, line_offset, greatest(0, line_offset - 1
        - lag(line_offset) OVER (PARTITION BY topic, partition_id ORDER BY line_offset)) AS gap
    FROM topic_lines
)
SELECT topic, partition_id, count(*) AS line_count,
    count(*) - count(DISTINCT line_offset) AS repeated_lines,
    min(line_offset) AS first_offset, max(line_offset) AS last_offset,
    sum(gap)::BIGINT AS missing_offsets, count(*) FILTER (gap > 0) AS gap_count,
    max(gap) AS longest_gap
FROM steps
GROUP BY topic, partition_id
