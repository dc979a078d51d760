-- uses: sightings
SELECT
    car_plate,
    lag(camera_id) OVER route AS from_camera_id,
    lag(passed_at) OVER route AS from_time,
    camera_id AS to_camera_id,
    passed_at AS to_time,
    abs(position_km - lag(position_km) OVER route) AS distance_km,
    (epoch_us(passed_at) - epoch_us(lag(passed_at) OVER route)) / 1e6 AS gap_seconds
FROM sightings
WINDOW route AS (PARTITION BY car_plate ORDER BY passed_at, position_km, camera_id)
QUALIFY distance_km * 3600 > 300 * gap_seconds
