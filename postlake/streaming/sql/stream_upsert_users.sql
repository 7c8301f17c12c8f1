SELECT ind, user_name, age, date_joined, sequence_number,
    count(*) OVER (PARTITION BY ind) AS deliveries
FROM streamed_users
WHERE ind IS NOT NULL
QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY ind)
