-- uses: sightings, camera_segments
SELECT
    s.car_plate, camera_id_start, camera_id_end,
    s.passed_at AS timestamp_start, t.passed_at AS timestamp_end,
    (epoch_us(s.passed_at) - epoch_us(t.passed_at)) / 1e6 AS seconds_early
FROM sightings s
JOIN camera_segments ON camera_id_start = s.camera_id
JOIN sightings t ON t.car_plate = s.car_plate AND t.camera_id = camera_id_end
WHERE t.passed_at BETWEEN s.passed_at - INTERVAL 10 MINUTES AND s.passed_at
