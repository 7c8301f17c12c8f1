SELECT age_group, category, count(category) AS category_count
FROM cleaned_users JOIN cleaned_posts USING (ind)
WHERE age_group IS NOT NULL
GROUP BY age_group, category
QUALIFY category_count = max(category_count) OVER (PARTITION BY age_group)
