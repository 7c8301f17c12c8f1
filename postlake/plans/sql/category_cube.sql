SELECT grouping(country, post_year, age_group)::INT AS rolled_up,
    country, post_year, age_group, category, count(DISTINCT ind) AS post_count
FROM cleaned_posts JOIN cleaned_locations USING (ind) JOIN cleaned_users USING (ind)
WHERE category IS NOT NULL
GROUP BY category, CUBE (country, post_year, age_group)
