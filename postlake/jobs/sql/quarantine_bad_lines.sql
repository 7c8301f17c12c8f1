SELECT DISTINCT topic, partition_id, line_offset,
    CASE WHEN trim(coalesce(line, ''), ' ') = '' THEN 'blank'
        WHEN record IS NULL THEN 'malformed'
        WHEN ind IS NULL THEN 'bad_key'
        WHEN NOT list_has_all(json_keys(record), CASE topic
            WHEN 'pin' THEN ['unique_id', 'title', 'description', 'poster_name', 'follower_count',
                'tag_list', 'is_image_or_video', 'image_src', 'downloaded', 'save_location',
                'category']
            WHEN 'geo' THEN ['timestamp', 'latitude', 'longitude', 'country']
            ELSE ['first_name', 'last_name', 'age', 'date_joined']
        END) THEN 'missing_field'
    END AS reason,
    line
FROM landed_messages
WHERE topic IN ('pin', 'geo', 'user') AND reason IS NOT NULL
