SELECT post.sequence_number, post.ind, post.arrived_at,
    count(*) FILTER (partner.topic = 'geo') > 0 AS has_location,
    count(*) FILTER (partner.topic = 'user') > 0 AS has_user
FROM streamed_messages AS post
JOIN streamed_messages AS partner ON partner.ind = post.ind AND partner.arrived_at
    BETWEEN post.arrived_at - INTERVAL 10 MINUTE AND post.arrived_at + INTERVAL 10 MINUTE
WHERE post.topic = 'pin'
GROUP BY post.sequence_number, post.ind, post.arrived_at
HAVING NOT (has_location AND has_user)
