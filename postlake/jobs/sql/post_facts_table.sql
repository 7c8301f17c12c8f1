SELECT DISTINCT ind, poster_name, category, follower_count, country, timestamp AS post_time,
    post_year, user_name, age_group, year_joined
FROM cleaned_posts LEFT JOIN cleaned_locations USING (ind) LEFT JOIN cleaned_users USING (ind)
WHERE ind IS NOT NULL
