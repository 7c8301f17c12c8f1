WITH readings AS (
    SELECT 'raw_posts' AS table_name, index AS ind, follower_count, downloaded FROM raw_posts
    UNION ALL BY NAME
    SELECT 'raw_locations' AS table_name, ind, timestamp AS time, latitude, longitude
    FROM raw_locations
    UNION ALL BY NAME
    SELECT 'raw_users' AS table_name, ind, date_joined AS time, age FROM raw_users
), verdicts AS (
    SELECT table_name, ind,
        ind IS NULL AS null_key,
        NOT regexp_full_match(follower_count, '|User Info Error|[0-9]+([.][0-9]+)?[kM]?')
            AS bad_followers,
        downloaded NOT IN ('', '0', '1') AS bad_downloaded,
        time <> '' AND (time LIKE '%/0000,%' OR time IS DISTINCT FROM
            strftime(try_strptime(time, '%m/%d/%Y, %H:%M:%S'), '%m/%d/%Y, %H:%M:%S')) AS bad_time,
        latitude <> '' AND (abs(try_cast(regexp_extract(latitude, '^[-+ .0-9eE]*$') AS DOUBLE))
            <= 90) IS NOT TRUE
        OR longitude <> '' AND (abs(try_cast(regexp_extract(longitude, '^[-+ .0-9eE]*$') AS DOUBLE))
            <= 180) IS NOT TRUE AS bad_coordinates,
        age <> '' AND (try_cast(regexp_extract(age, '^ *[+-]?[0-9]+ *$') AS INT) >= 18) IS NOT TRUE
            AS bad_age
    FROM readings
)
SELECT table_name, ind, rule, count(*) AS row_count
FROM verdicts UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (table_name, ind))))
WHERE broken
GROUP BY ALL
