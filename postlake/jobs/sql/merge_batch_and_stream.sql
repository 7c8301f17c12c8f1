WITH posts AS (
    SELECT DISTINCT ON (ind) * FROM (
        SELECT *, 'batch' AS route, produced_at AS sent FROM landed_posts
        UNION ALL BY NAME SELECT *, 'stream' AS route, arrived_at AS sent FROM streamed_posts
    ) WHERE ind IS NOT NULL
    ORDER BY sent DESC, route DESC, sequence_number DESC, partition_id DESC, line_offset DESC
), locations AS (
    SELECT DISTINCT ON (ind) * FROM (
        SELECT *, 'batch' AS route, produced_at AS sent FROM landed_locations
        UNION ALL BY NAME SELECT *, 'stream' AS route, arrived_at AS sent FROM streamed_locations
    ) WHERE ind IS NOT NULL
    ORDER BY sent DESC, route DESC, sequence_number DESC, partition_id DESC, line_offset DESC
), users AS (
    SELECT DISTINCT ON (ind) * FROM (
        SELECT *, 'batch' AS route, produced_at AS sent FROM landed_users
        UNION ALL BY NAME SELECT *, 'stream' AS route, arrived_at AS sent FROM streamed_users
    ) WHERE ind IS NOT NULL
    ORDER BY sent DESC, route DESC, sequence_number DESC, partition_id DESC, line_offset DESC
)
SELECT ind, title, poster_name, follower_count, category, country, timestamp AS post_time,
    user_name, age, date_joined,
    posts.route AS post_route, locations.route AS location_route, users.route AS user_route
FROM posts FULL JOIN locations USING (ind) FULL JOIN users USING (ind)
