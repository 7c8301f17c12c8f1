WITH sent AS (
    SELECT index AS ind, list_transform(
        [*COLUMNS(* EXCLUDE (index, downloaded))], lambda text: coalesce(text, '')
    ) AS original
    FROM source_posts
), delivered AS (
    SELECT index AS ind, list_transform(
        [*COLUMNS(* EXCLUDE (index, downloaded))], lambda text: coalesce(text, '')
    ) AS delivery
    FROM raw_posts
    WHERE index IS NOT NULL
)
SELECT ind,
    CASE WHEN count(delivery) = 0 THEN 'undelivered'
        WHEN count(original) = 0 THEN 'not_in_source'
        WHEN bool_or(delivery <> original) THEN 'changed'
    END AS status,
    count(delivery) AS deliveries, count(*) FILTER (delivery <> original) AS differing
FROM sent FULL JOIN delivered USING (ind)
GROUP BY ind
HAVING status IS NOT NULL
