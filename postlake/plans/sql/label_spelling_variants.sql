SELECT column_name, spelling,
    first(spelling) OVER (
        PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling
    ) AS usual_spelling,
    count(*) AS row_count
FROM (
    SELECT 'category' AS column_name, category AS spelling FROM cleaned_posts
    UNION ALL SELECT 'country', country FROM cleaned_locations
)
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
