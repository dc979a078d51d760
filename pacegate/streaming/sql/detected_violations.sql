-- uses: live_runs
SELECT DISTINCT
    first.car_plate,
    last.passed_at::DATE AS violation_date,
    if(first.passed_at < last.passed_at, 'average', 'instantaneous') AS violation_type,
    first.camera_id AS camera_id_start,
    if(first.passed_at < last.passed_at, last.camera_id, NULL) AS camera_id_end,
    first.passed_at AS timestamp_start,
    if(first.passed_at < last.passed_at, last.passed_at, NULL) AS timestamp_end,
    (first.speed_reading + last.speed_reading) / 2 AS measured_speed,
    last.speed_limit
FROM (SELECT unnest([a, b, c, a, b]) AS first, unnest([a, b, c, b, c]) AS last FROM live_runs)
WHERE measured_speed > last.speed_limit
