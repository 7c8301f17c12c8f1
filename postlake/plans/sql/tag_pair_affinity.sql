WITH tagged AS (
    SELECT ind, tag, count(*) OVER (PARTITION BY tag) AS posts
    FROM (SELECT DISTINCT ind, tag FROM tag_uses WHERE ind IS NOT NULL)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_posts, a.posts AS posts_a,
    b.posts AS posts_b,
    count(*) * (SELECT count(DISTINCT ind) FROM tagged) / (a.posts * b.posts) AS lift
FROM tagged AS a JOIN tagged AS b ON a.ind = b.ind AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.posts, b.posts
HAVING count(*) >= 3
