SELECT country, poster_name, max(follower_count) AS follower_count
FROM cleaned_locations JOIN cleaned_posts USING (ind)
GROUP BY ALL
