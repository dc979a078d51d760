-- uses: matched_readings
SELECT
    car_plate, timestamp_end::DATE AS violation_date, 'average' AS violation_type,
    camera_id_start, camera_id_end, timestamp_start, timestamp_end,
    mean_speed AS measured_speed, speed_limit
FROM matched_readings
WHERE mean_speed > speed_limit
UNION
SELECT
    car_plate, passed_at::DATE, 'instantaneous',
    camera_id, NULL, passed_at, NULL, speed_reading, speed_limit
FROM distinct_readings
WHERE is_speeding AND car_plate IS NOT NULL AND passed_at IS NOT NULL
