WITH records AS (
    SELECT request_id, try_cast(element.key AS INT) AS record_position, url_path[9:] AS topic,
        element.value -> '$.value' AS record
    FROM request_objects, json_each(envelope -> '$.records') AS element
    WHERE http_method = 'POST' AND url_path IN ('/topics/pin', '/topics/geo', '/topics/user')
        AND json_type(envelope, '$.records') = 'ARRAY'
)
SELECT request_id, record_position, topic,
    try_cast(regexp_extract(
        if(topic = 'pin', record ->> 'index', record ->> 'ind'), '^ *[+-]?[0-9]+ *$'
    ) AS BIGINT) AS ind,
    len(json_keys(record))::INT AS field_count, record::VARCHAR AS record_json
FROM records
WHERE json_type(record) = 'OBJECT'
