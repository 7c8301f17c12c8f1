SELECT follower_count AS follower_text,
    CASE WHEN regexp_full_match(follower_count, '[0-9]+([.][0-9]+)?[kM]?')
        THEN replace(replace(follower_count, 'k', 'e3'), 'M', 'e6')::DOUBLE
    END AS followers,
    CASE WHEN followers IS NOT NULL THEN 'parsed'
        WHEN coalesce(follower_count, '') IN ('', 'User Info Error') THEN 'missing'
        ELSE 'unreadable'
    END AS status,
    count(*) AS row_count
FROM raw_posts
GROUP BY follower_count
