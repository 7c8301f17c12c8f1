SELECT year_joined, count(*) AS number_users_joined, count(DISTINCT ind) AS distinct_keys
FROM streamed_users
WHERE ind IS NOT NULL
GROUP BY year_joined
