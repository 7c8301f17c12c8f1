SELECT country, category, count(category) AS category_count
FROM cleaned_locations JOIN cleaned_posts USING (ind)
GROUP BY country, category
QUALIFY category_count = max(category_count) OVER (PARTITION BY country)
