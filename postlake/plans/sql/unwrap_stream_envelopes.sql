WITH records AS (
    SELECT request_id, received_at, split_part(url_path, '/', 3) AS stream_name,
        envelope -> '$.Data' AS record
    FROM request_objects
    WHERE http_method = 'PUT' AND regexp_full_match(url_path, '/streams/(pin|geo|user)/record')
)
SELECT request_id, received_at, stream_name,
    try_cast(regexp_extract(
        if(stream_name = 'pin', record ->> 'index', record ->> 'ind'), '^ *[+-]?[0-9]+ *$'
    ) AS BIGINT) AS ind,
    len(json_keys(record))::INT AS field_count, record::VARCHAR AS record_json
FROM records
WHERE json_type(record) = 'OBJECT'
