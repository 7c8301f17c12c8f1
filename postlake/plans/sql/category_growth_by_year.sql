WITH counts AS (
    SELECT post_year, category, count(DISTINCT ind) AS post_count
    FROM cleaned_locations JOIN cleaned_posts USING (ind)
    WHERE post_year IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    this.post_count / sum(this.post_count) OVER (PARTITION BY this.post_year) AS year_share,
    (rank() OVER (PARTITION BY this.post_year ORDER BY this.post_count DESC))::INT AS year_rank,
    this.post_count / earlier.post_count - 1 AS growth
FROM counts AS this
LEFT JOIN counts AS earlier
    ON earlier.category = this.category AND earlier.post_year = this.post_year - 1
