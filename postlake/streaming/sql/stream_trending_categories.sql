WITH windowed AS (
    SELECT date_trunc('hour', arrived_at) - to_hours(unnest(range(6))) AS window_start, category
    FROM streamed_posts
    WHERE ind IS NOT NULL AND category IS NOT NULL
)
SELECT window_start, category, count(*) AS record_count,
    (row_number() OVER (PARTITION BY window_start ORDER BY record_count DESC, category))::INT
        AS category_place
FROM windowed
GROUP BY window_start, category
QUALIFY category_place <= 3
