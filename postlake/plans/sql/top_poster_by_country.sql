SELECT DISTINCT country, poster_name, follower_count
FROM cleaned_locations JOIN cleaned_posts USING (ind)
QUALIFY follower_count = max(follower_count) OVER (PARTITION BY country)
