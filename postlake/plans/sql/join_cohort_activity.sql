WITH people AS (
    SELECT ind, year_joined, (user_name, date_joined) AS person
    FROM cleaned_users
    WHERE ind IS NOT NULL AND date_joined IS NOT NULL AND user_name <> ''
), cohorts AS (
    SELECT year_joined, count(DISTINCT person) AS cohort_size FROM people GROUP BY year_joined
)
SELECT year_joined, post_year, count(DISTINCT person) AS active_people, cohort_size,
    active_people / cohort_size AS active_share
FROM people JOIN cleaned_locations USING (ind) JOIN cohorts USING (year_joined)
WHERE post_year IS NOT NULL
GROUP BY year_joined, post_year, cohort_size
