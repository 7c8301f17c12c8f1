WITH routes AS (
    SELECT split_part(url_path, '/', 3) AS path_stream, envelope ->> 'StreamName' AS named_stream,
        envelope ->> 'PartitionKey' AS partition_key, count(*) AS request_count
    FROM request_objects
    WHERE http_method = 'PUT' AND regexp_full_match(url_path, '/streams/(pin|geo|user)/record')
    GROUP BY ALL
)
SELECT *, request_count / sum(request_count) OVER (PARTITION BY path_stream) AS load_share,
    named_stream <> 'streaming-' || path_stream AS misnamed
FROM routes
