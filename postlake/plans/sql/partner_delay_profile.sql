WITH arrivals AS (
    SELECT topic, ind, sequence_number, epoch_us(arrived_at) AS arrival FROM streamed_messages
    WHERE ind IS NOT NULL
), nearest AS (
    SELECT partner_stream, min(abs(partner.arrival - post.arrival)) AS delay
    FROM (SELECT *, unnest(['geo', 'user']) AS partner_stream FROM arrivals WHERE topic = 'pin') post
    LEFT JOIN arrivals partner ON partner.ind = post.ind AND partner.topic = partner_stream
    GROUP BY partner_stream, post.sequence_number
)
SELECT partner_stream, wait_seconds, count(*) FILTER (delay <= wait_seconds * 1e6) AS linked_posts,
    linked_posts / count(*) AS linked_share
FROM (SELECT *, unnest([1, 10, 60, 600, 3600, 21600, 86400]) AS wait_seconds FROM nearest)
GROUP BY partner_stream, wait_seconds
