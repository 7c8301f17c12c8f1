SELECT post_year, category, count(category) AS category_count
FROM cleaned_locations JOIN cleaned_posts USING (ind)
GROUP BY ALL
