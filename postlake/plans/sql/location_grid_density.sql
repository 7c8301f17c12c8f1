WITH favourites AS (
    SELECT cell_lat, cell_lon, category AS top_category, count(DISTINCT ind) AS posts
    FROM grid_points JOIN cleaned_posts USING (ind)
    WHERE category IS NOT NULL
    GROUP BY cell_lat, cell_lon, category
    QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY posts DESC, category) = 1
)
SELECT cell_lat, cell_lon, count(DISTINCT ind) AS post_count, top_category,
    coalesce(posts, 0) AS top_category_posts
FROM grid_points LEFT JOIN favourites USING (cell_lat, cell_lon)
WHERE ind IS NOT NULL
GROUP BY ALL
