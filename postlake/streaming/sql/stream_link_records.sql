SELECT p.sequence_number AS post_sequence, l.sequence_number AS location_sequence,
    u.sequence_number AS user_sequence, ind, category, country, user_name
FROM streamed_posts p JOIN streamed_locations l USING (ind) JOIN streamed_users u USING (ind)
WHERE l.arrived_at BETWEEN p.arrived_at - INTERVAL 10 MINUTE AND p.arrived_at + INTERVAL 10 MINUTE
    AND u.arrived_at BETWEEN p.arrived_at - INTERVAL 10 MINUTE AND p.arrived_at + INTERVAL 10 MINUTE
