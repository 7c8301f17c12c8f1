SELECT category, tag, count(DISTINCT ind) AS post_count,
    (row_number() OVER (PARTITION BY category ORDER BY post_count DESC, tag))::INT AS tag_place
FROM tag_uses
WHERE ind IS NOT NULL AND category IS NOT NULL
GROUP BY category, tag
QUALIFY tag_place <= 10
