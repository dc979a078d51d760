-- uses: stored_entries
SELECT
    doc_id, entry_no, car_plate, violation_type, camera_id_start, camera_id_end,
    s.latitude AS start_latitude, s.longitude AS start_longitude,
    t.latitude AS end_latitude, t.longitude AS end_longitude,
    t.position_km - s.position_km AS length_km,
    own.speed_limit, measured_speed,
    measured_speed - own.speed_limit AS excess_speed
FROM stored_entries
LEFT JOIN cameras s ON s.camera_id = camera_id_start
LEFT JOIN cameras t ON t.camera_id = camera_id_end
LEFT JOIN cameras own
    ON own.camera_id = if(violation_type = 'instantaneous', camera_id_start, camera_id_end)
