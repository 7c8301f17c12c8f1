WITH found AS (
    SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY ind) - 1 AS row_offset, ind
    FROM (
        SELECT 'source_posts' AS table_name, index AS ind FROM source_posts
        UNION ALL SELECT 'source_locations', ind FROM source_locations
        UNION ALL SELECT 'source_users', ind FROM source_users
    )
    QUALIFY row_offset = (SELECT count(*) // 2 FROM source_posts)
)
SELECT *, ind IN (SELECT ind FROM found WHERE table_name = 'source_posts') AS matches_post
FROM found
