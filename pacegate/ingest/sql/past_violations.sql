WITH fields AS (
    SELECT
        car_plate,
        nullif(trim(camera_id_start, ' '), '') AS start_camera,
        nullif(trim(camera_id_end, ' '), '') AS end_camera,
        nullif(trim(timestamp_start, ' '), '') AS start_time,
        nullif(trim(timestamp_end, ' '), '') AS end_time,
        nullif(trim(speed_reading, ' '), '') AS speed
    FROM historic_violations
),
typed AS (
    SELECT
        *,
        try_cast(rtrim(start_time, 'Z') AS TIMESTAMP)::TIMESTAMPTZ AS timestamp_start,
        try_cast(rtrim(end_time, 'Z') AS TIMESTAMP)::TIMESTAMPTZ AS timestamp_end,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?' AS time_form
    FROM fields
)
SELECT DISTINCT
    car_plate, timestamp_start::DATE AS violation_date, 'average' AS violation_type,
    try_cast(start_camera AS BIGINT) AS camera_id_start,
    try_cast(end_camera AS BIGINT) AS camera_id_end,
    timestamp_start, timestamp_end,
    try_cast(speed AS DOUBLE) AS measured_speed
FROM typed
WHERE car_plate IS NOT NULL
    AND regexp_full_match(start_time, time_form) AND timestamp_start IS NOT NULL
    AND (end_time IS NULL OR regexp_full_match(end_time, time_form) AND timestamp_end IS NOT NULL)
    AND (start_camera IS NULL OR regexp_full_match(start_camera, '\d{1,18}'))
    AND (end_camera IS NULL OR regexp_full_match(end_camera, '\d{1,18}'))
    AND (speed IS NULL OR regexp_full_match(speed, '-?\d+(\.\d+)?'))
