SELECT country, category, count(DISTINCT ind) AS post_count, count(*) AS pair_count
FROM cleaned_locations JOIN cleaned_posts USING (ind)
WHERE category IS NOT NULL
GROUP BY country, category
QUALIFY post_count = max(post_count) OVER (PARTITION BY country)
