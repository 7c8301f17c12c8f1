WITH fields AS (
    SELECT topic, field.key AS field_name,
        CASE WHEN field.type IN ('BIGINT', 'UBIGINT')
                THEN if(try_cast(field.value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
            WHEN field.type = 'OBJECT' THEN 'struct'
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type <> 'NULL' THEN lower(field.type)
        END AS kind
    FROM landed_messages, json_each(record) AS field
)
SELECT topic, field_name,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS present_count,
    count(*) - count(kind) AS null_count
FROM fields
GROUP BY topic, field_name
