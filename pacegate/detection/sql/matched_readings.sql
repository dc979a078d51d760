-- uses: distinct_readings, camera_segments
SELECT
    s.car_plate, camera_id_start, camera_id_end,
    s.passed_at AS timestamp_start, t.passed_at AS timestamp_end,
    (epoch_us(t.passed_at) - epoch_us(s.passed_at)) / 1e6 AS travel_seconds,
    (s.speed_reading + t.speed_reading) / 2 AS mean_speed,
    length_km / (travel_seconds / 3600) AS distance_speed,
    t.speed_limit,
    s.is_speeding OR t.is_speeding AS has_fast_reading,
    s.is_punctual AND t.is_punctual AS is_punctual
FROM distinct_readings s
JOIN camera_segments ON camera_id_start = s.camera_id
JOIN distinct_readings t ON t.car_plate = s.car_plate AND t.camera_id = camera_id_end
    AND t.passed_at > s.passed_at AND t.passed_at <= s.passed_at + INTERVAL 10 MINUTES
