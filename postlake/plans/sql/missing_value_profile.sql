WITH cells AS (
    SELECT 'raw_posts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_posts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_locations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_locations)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (cell = CASE column_name
        WHEN 'title' THEN 'No Title Data Available'
        WHEN 'description' THEN 'No description available Story format'
        WHEN 'follower_count' THEN 'User Info Error'
        WHEN 'tag_list' THEN 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'
        WHEN 'image_src' THEN 'Image src error.'
    END) AS placeholder_count
FROM cells
GROUP BY table_name, column_name
