SELECT country, poster_name, follower_count
FROM cleaned_locations JOIN cleaned_posts USING (ind)
ORDER BY follower_count DESC NULLS LAST, country NULLS LAST, poster_name NULLS LAST
LIMIT 1
