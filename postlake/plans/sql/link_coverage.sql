SELECT p IS NOT NULL AS has_post, l IS NOT NULL AS has_location, u IS NOT NULL AS has_user,
    count(*) AS key_count,
    coalesce(sum(p), 0)::BIGINT AS post_rows,
    coalesce(sum(l), 0)::BIGINT AS location_rows,
    coalesce(sum(u), 0)::BIGINT AS user_rows,
    coalesce(sum(p * l), 0)::BIGINT AS location_pairs,
    coalesce(sum(p * u), 0)::BIGINT AS user_pairs
FROM (SELECT index AS ind, count(*) AS p FROM raw_posts GROUP BY index)
FULL JOIN (SELECT ind, count(*) AS l FROM raw_locations GROUP BY ind) USING (ind)
FULL JOIN (SELECT ind, count(*) AS u FROM raw_users GROUP BY ind) USING (ind)
WHERE ind IS NOT NULL
GROUP BY 1, 2, 3
