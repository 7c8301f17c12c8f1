SELECT ind, sequence_number, arrived_at, title, poster_name, follower_count, category
FROM streamed_posts
WHERE ind IS NOT NULL
QUALIFY sequence_number = min(sequence_number) OVER (PARTITION BY ind)
