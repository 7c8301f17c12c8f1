WITH all_versions AS (
    SELECT topic, ind, sequence_number, to_json([unique_id, title, description,
        follower_count::VARCHAR, poster_name, tag_list, is_image_or_video, image_src,
        save_location, category])::VARCHAR AS version
    FROM (FROM landed_posts UNION ALL BY NAME FROM streamed_posts)
    UNION ALL
    SELECT topic, ind, sequence_number, to_json([country, (latitude + 0)::VARCHAR,
        (longitude + 0)::VARCHAR, timestamp::VARCHAR])::VARCHAR
    FROM (FROM landed_locations UNION ALL BY NAME FROM streamed_locations)
    UNION ALL
    SELECT topic, ind, sequence_number,
        to_json([user_name, age::VARCHAR, date_joined::VARCHAR])::VARCHAR
    FROM (FROM landed_users UNION ALL BY NAME FROM streamed_users)
), per_key AS (
    SELECT topic,
        list_sort(list(DISTINCT version) FILTER (sequence_number IS NULL)) AS by_batch,
        list_sort(list(DISTINCT version) FILTER (sequence_number IS NOT NULL)) AS by_stream
    FROM all_versions
    WHERE ind IS NOT NULL
    GROUP BY topic, ind
)
SELECT topic AS entity,
    CASE WHEN by_stream IS NULL THEN 'batch_only'
        WHEN by_batch IS NULL THEN 'stream_only'
        WHEN by_batch = by_stream THEN 'same'
        ELSE 'different'
    END AS status,
    count(*) AS key_count
FROM per_key
GROUP BY ALL
