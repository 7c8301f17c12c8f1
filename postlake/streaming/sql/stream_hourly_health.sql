SELECT stream_name, date_trunc('hour', arrived_at) AS window_start, count(*) AS record_count,
    sum(octet_length(data))::BIGINT AS byte_count, count(*) - count(ind) AS unusable_count,
    count(ind) - count(DISTINCT ind) AS repeat_count
FROM streamed_messages
GROUP BY ALL
