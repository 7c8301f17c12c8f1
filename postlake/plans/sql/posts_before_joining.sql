SELECT year_joined, count(DISTINCT ind) AS post_count,
    count(DISTINCT ind) FILTER (timestamp < date_joined) AS early_posts,
    early_posts / post_count AS early_share
FROM cleaned_users JOIN cleaned_locations USING (ind)
WHERE date_joined IS NOT NULL AND timestamp IS NOT NULL
GROUP BY year_joined
