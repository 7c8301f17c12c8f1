WITH posts AS (
    SELECT 'batch' AS route, ind, category, poster_name, follower_count FROM landed_posts
    UNION ALL SELECT 'stream', ind, category, poster_name, follower_count FROM streamed_posts
), locations AS (
    SELECT 'batch' AS route, ind, country, post_year FROM landed_locations
    UNION ALL SELECT 'stream', ind, country, post_year FROM streamed_locations
), users AS (
    SELECT 'batch' AS route, ind, age_group, year_joined::VARCHAR AS joined FROM landed_users
    WHERE regexp_matches(line, '[^ \r\n]')
    UNION ALL SELECT 'stream', ind, age_group, year_joined::VARCHAR FROM streamed_users
), placed AS (
    FROM locations JOIN posts USING (route, ind)
), owned AS (
    FROM users JOIN posts USING (route, ind)
), contenders AS (
    SELECT route, 'top_category_by_country' AS report, country AS label_1, category AS label_2,
        count(category)::DOUBLE AS measure
    FROM placed GROUP BY ALL
    UNION ALL
    SELECT route, 'top_category_by_year', post_year::VARCHAR, category, count(category)
    FROM placed GROUP BY ALL
    UNION ALL
    SELECT route, 'top_poster_by_country', country, poster_name, max(follower_count)
    FROM placed GROUP BY ALL
    UNION ALL
    SELECT route, 'top_category_by_age', age_group, category, count(category)
    FROM owned WHERE age_group IS NOT NULL GROUP BY ALL
)
SELECT *, NULL::DOUBLE AS median_value FROM contenders
QUALIFY measure = max(measure) OVER (PARTITION BY route, report, label_1)
UNION ALL
SELECT route, 'users_joined_by_year', joined, NULL, count(ind), NULL
FROM users GROUP BY route, joined
UNION ALL
SELECT route, 'median_followers_by_age', age_group, NULL, NULL, quantile_disc(follower_count, 0.5)
FROM owned GROUP BY route, age_group
UNION ALL
SELECT route, 'median_followers_by_join_year', joined, NULL, NULL,
    quantile_disc(follower_count, 0.5)
FROM owned GROUP BY route, joined
UNION ALL
SELECT route, 'median_followers_by_age_and_join_year', age_group, joined, NULL,
    quantile_disc(follower_count, 0.5)
FROM owned GROUP BY route, age_group, joined
