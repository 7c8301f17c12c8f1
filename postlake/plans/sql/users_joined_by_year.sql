SELECT year_joined, count(ind) AS number_users_joined FROM cleaned_users GROUP BY ALL
