SELECT age_group, count(follower_count) AS value_count,
    quantile_disc(follower_count, 0.5) AS median_follower_count
FROM streamed_users JOIN streamed_posts USING (ind)
GROUP BY age_group
