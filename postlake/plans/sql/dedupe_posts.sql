WITH copies AS (
    SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list,
        is_image_or_video, image_src, save_location, category, count(*) AS copies
    FROM cleaned_posts
    WHERE ind IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (copies),
    (sum(copies) OVER (PARTITION BY ind))::BIGINT AS deliveries,
    count(*) OVER (PARTITION BY ind) AS versions
FROM copies
QUALIFY 1 = row_number() OVER (
    PARTITION BY ind
    ORDER BY copies DESC, unique_id DESC, title DESC, description DESC, follower_count DESC,
        poster_name DESC, tag_list DESC, is_image_or_video DESC, image_src DESC,
        save_location DESC, category DESC
)
