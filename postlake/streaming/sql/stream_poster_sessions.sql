WITH pauses AS (
    SELECT poster_name, arrived_at,
        arrived_at - lag(arrived_at) OVER (PARTITION BY poster_name ORDER BY arrived_at) AS pause
    FROM streamed_posts
    WHERE ind IS NOT NULL AND poster_name <> 'User Info Error'
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY poster_name ORDER BY arrived_at) AS burst
    FROM pauses
)
SELECT poster_name, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    count(*) AS record_count
FROM numbered
GROUP BY poster_name, burst
