WITH placed AS (
    FROM landed_locations JOIN landed_posts USING (ind)
    SELECT country, post_year, category, poster_name, follower_count
), owned AS (
    FROM landed_users JOIN landed_posts USING (ind)
    SELECT age_group, year_joined, category, follower_count
), by_country AS (
    SELECT country, category, count(category) AS pairs FROM placed GROUP BY ALL
), by_age AS (
    SELECT age_group, category, count(category) AS pairs FROM owned GROUP BY ALL
)
SELECT 'category_max_pair_by_country' AS report, country AS label_1, max(category) AS label_2,
    max(pairs)::DOUBLE AS measure, NULL::DOUBLE AS median_value
FROM by_country GROUP BY country
UNION ALL
SELECT 'category_counts_by_year', post_year::VARCHAR, category, count(category), NULL
FROM placed GROUP BY post_year, category
UNION ALL
SELECT 'follower_max_by_country_poster', country, poster_name, max(follower_count), NULL
FROM placed GROUP BY country, poster_name
UNION ALL
(SELECT 'most_followed_country', country, poster_name, follower_count, NULL
FROM placed ORDER BY follower_count DESC NULLS LAST, country NULLS LAST, poster_name NULLS LAST
LIMIT 1)
UNION ALL
SELECT 'category_counts_by_age', *, NULL FROM by_age
UNION ALL
SELECT 'top_category_by_age', *, NULL FROM by_age WHERE age_group IS NOT NULL
QUALIFY pairs = max(pairs) OVER (PARTITION BY age_group)
UNION ALL
SELECT 'median_followers_by_age', age_group, NULL, NULL, quantile_disc(follower_count, 0.5)
FROM owned GROUP BY age_group
UNION ALL
SELECT 'users_joined_by_year', year_joined::VARCHAR, NULL, count(ind), NULL
FROM landed_users WHERE regexp_matches(line, '[^ \r\n]') GROUP BY year_joined
UNION ALL
SELECT 'median_followers_by_join_year', year_joined::VARCHAR, NULL, NULL,
    quantile_disc(follower_count, 0.5)
FROM owned GROUP BY year_joined
UNION ALL
SELECT 'median_followers_by_age_and_join_year', age_group, year_joined::VARCHAR, NULL,
    quantile_disc(follower_count, 0.5)
FROM owned GROUP BY age_group, year_joined
