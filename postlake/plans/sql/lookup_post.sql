SELECT index AS ind, unique_id, title, poster_name, category
FROM source_posts
WHERE unique_id = (SELECT max(unique_id) FROM source_posts WHERE unique_id <> '')
