SELECT category, count(DISTINCT ind) AS post_count,
    count(DISTINCT ind) FILTER (is_image_or_video = 'image') AS image_posts,
    count(DISTINCT ind) FILTER (is_image_or_video = 'video') AS video_posts,
    count(DISTINCT ind) FILTER (coalesce(is_image_or_video, '') NOT IN ('image', 'video'))
        AS other_posts,
    count(DISTINCT ind) FILTER (downloaded = '1') AS downloaded_posts,
    count(DISTINCT ind) FILTER (image_src IS NULL) AS missing_image_posts
FROM cleaned_posts
WHERE ind IS NOT NULL
GROUP BY category
