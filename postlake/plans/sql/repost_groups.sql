WITH RECURSIVE marks AS (
    SELECT ind, 'id ' || unique_id AS mark FROM cleaned_posts WHERE ind IS NOT NULL
    UNION SELECT ind, 'image ' || image_src FROM cleaned_posts WHERE ind IS NOT NULL
), links AS (
    SELECT DISTINCT one.ind AS member, other.ind AS neighbour
    FROM marks AS one JOIN marks AS other USING (mark)
), reached AS (
    SELECT ind, ind AS member FROM marks
    UNION SELECT ind, neighbour FROM reached JOIN links USING (member)
)
SELECT ind, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ind
