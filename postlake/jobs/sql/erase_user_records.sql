WITH judged AS (
    SELECT ind, coalesce(age BETWEEN 0 AND 17, false) AS minor,
        minor OR user_name <> '' AND date_joined IS NOT NULL
            AND bool_or(minor) OVER (PARTITION BY user_name, date_joined) AS chosen
    FROM cleaned_users
), stored AS (
    SELECT 'users' AS table_name, ind, chosen FROM judged
    UNION ALL SELECT 'posts', ind, false FROM cleaned_posts
    UNION ALL SELECT 'locations', ind, false FROM cleaned_locations
)
SELECT table_name, ind, count(*) AS rows_before,
    count(*) FILTER (NOT chosen AND due IS NULL) AS rows_after
FROM stored LEFT JOIN (SELECT DISTINCT ind, true AS due FROM judged WHERE chosen) USING (ind)
GROUP BY table_name, ind
