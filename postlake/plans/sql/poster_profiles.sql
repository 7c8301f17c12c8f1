WITH own AS (
    FROM cleaned_posts WHERE ind IS NOT NULL AND poster_name <> 'User Info Error'
), favourites AS (
    SELECT poster_name, category AS main_category
    FROM own
    WHERE category IS NOT NULL
    GROUP BY poster_name, category
    QUALIFY 1 = row_number() OVER (
        PARTITION BY poster_name ORDER BY count(DISTINCT ind) DESC, category
    )
)
SELECT poster_name, count(DISTINCT ind) AS post_count, max(follower_count) AS max_followers,
    main_category, count(DISTINCT country) AS country_count,
    min(timestamp) AS first_post, max(timestamp) AS last_post
FROM own LEFT JOIN cleaned_locations USING (ind) LEFT JOIN favourites USING (poster_name)
GROUP BY poster_name, main_category
