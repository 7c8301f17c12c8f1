SELECT country, max(category) AS category, max(pairs) AS category_count
FROM (
    SELECT country, category, count(category) AS pairs
    FROM cleaned_locations JOIN cleaned_posts USING (ind)
    GROUP BY ALL
)
GROUP BY country
