SELECT age_group, quantile_disc(follower_count, 0.5) AS median_follower_count
FROM cleaned_users JOIN cleaned_posts USING (ind)
GROUP BY ALL
