SELECT sequence_number, poster_name,
    lag(follower_count) OVER (PARTITION BY poster_name ORDER BY sequence_number)
        AS previous_followers,
    follower_count
FROM streamed_posts
WHERE ind IS NOT NULL AND poster_name <> 'User Info Error' AND follower_count IS NOT NULL
QUALIFY previous_followers <> follower_count
