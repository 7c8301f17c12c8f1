WITH RECURSIVE busy AS (
    SELECT cell_lat, cell_lon, count(*) AS point_count,
        (cell_lat + 90) * 360 + cell_lon + 180 AS cell
    FROM grid_points
    GROUP BY cell_lat, cell_lon
    QUALIFY point_count > avg(point_count) OVER ()
), touching AS (
    SELECT one.cell AS member, other.cell AS neighbour
    FROM busy AS one JOIN busy AS other
        ON abs(one.cell_lat - other.cell_lat) <= 1
        AND abs(one.cell_lon - other.cell_lon) IN (0, 1, 359)
), reached AS (
    SELECT cell, cell AS member FROM busy
    UNION SELECT cell, neighbour FROM reached JOIN touching USING (member)
)
SELECT busy.cell_lat, busy.cell_lon, busy.point_count, min(member) AS hotspot_id,
    sum(other.point_count)::BIGINT AS hotspot_points
FROM busy JOIN reached USING (cell) JOIN busy AS other ON other.cell = member
GROUP BY ALL
