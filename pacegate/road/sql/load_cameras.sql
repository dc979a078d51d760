SELECT camera_id, latitude AS lat, longitude AS lon, position_km AS pos, speed_limit
FROM cameras
