WITH per_key AS (
    SELECT 'raw_posts' AS table_name, count(*) AS deliveries, count(DISTINCT t) AS versions
    FROM raw_posts t WHERE index IS NOT NULL GROUP BY index
    UNION ALL
    SELECT 'raw_locations', count(*), count(DISTINCT t)
    FROM raw_locations t WHERE ind IS NOT NULL GROUP BY ind
    UNION ALL
    SELECT 'raw_users', count(*), count(DISTINCT t)
    FROM raw_users t WHERE ind IS NOT NULL GROUP BY ind
)
SELECT table_name, deliveries, count(*) AS key_count,
    count(*) FILTER (versions > 1) AS conflicting_keys
FROM per_key
GROUP BY table_name, deliveries
