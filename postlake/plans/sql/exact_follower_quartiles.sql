SELECT age_group, year_joined, n AS value_count,
    ascending[(n + 3) // 4] AS q1, ascending[(n + 1) // 2] AS q2, ascending[(3 * n + 3) // 4] AS q3
FROM (
    SELECT age_group, year_joined, count(follower_count) AS n,
        list(follower_count ORDER BY follower_count NULLS LAST) AS ascending
    FROM cleaned_users JOIN cleaned_posts USING (ind)
    GROUP BY age_group, year_joined
)
