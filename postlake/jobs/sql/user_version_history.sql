WITH changes AS (
    FROM landed_users
    WHERE ind IS NOT NULL
    QUALIFY (user_name, age, date_joined) IS DISTINCT FROM lag((user_name, age, date_joined))
        OVER (PARTITION BY ind ORDER BY produced_at, partition_id, line_offset)
)
SELECT ind, (row_number() OVER history)::INT AS version, user_name, age, date_joined,
    produced_at AS valid_from, lead(produced_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY ind ORDER BY produced_at, partition_id, line_offset)
