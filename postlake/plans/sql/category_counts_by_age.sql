SELECT age_group, category, count(category) AS category_count
FROM cleaned_users JOIN cleaned_posts USING (ind)
GROUP BY ALL
