SELECT *, CASE WHEN speed_limit > 0 THEN length_km * 3600 / speed_limit END AS min_legal_seconds
FROM (
    SELECT
        c.camera_id AS camera_id_start,
        lead(c.camera_id) OVER road AS camera_id_end,
        lead(c.position_km) OVER road - c.position_km AS length_km,
        lead(c.speed_limit) OVER road AS speed_limit
    FROM cameras c
    WINDOW road AS (ORDER BY c.position_km, c.camera_id)
)
WHERE camera_id_end IS NOT NULL
