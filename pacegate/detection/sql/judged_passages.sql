SELECT
    p.* REPLACE (CASE WHEN isfinite(p.speed_reading) THEN p.speed_reading END AS speed_reading),
    c.position_km, c.speed_limit,
    coalesce(isfinite(p.speed_reading) AND p.speed_reading > c.speed_limit, false) AS is_speeding,
    coalesce(sent_at BETWEEN passed_at AND passed_at + INTERVAL 24 HOURS, false) AS is_punctual
FROM passages p LEFT JOIN cameras c ON c.camera_id = p.camera_id
