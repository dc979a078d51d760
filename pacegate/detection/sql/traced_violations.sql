-- uses: complete_runs
-- found_at is when a live job would first have had the whole run; null if it never would.
SELECT
    first.car_plate,
    last.passed_at::DATE AS violation_date,
    if(first.passed_at < last.passed_at, 'average', 'instantaneous') AS violation_type,
    first.camera_id AS camera_id_start,
    if(first.passed_at < last.passed_at, last.camera_id, NULL) AS camera_id_end,
    first.passed_at AS timestamp_start,
    if(first.passed_at < last.passed_at, last.passed_at, NULL) AS timestamp_end,
    (first.speed_reading + last.speed_reading) / 2 AS measured_speed,
    min(completed_at) FILTER (is_punctual) AS found_at
FROM (
    SELECT
        unnest([a, b, c, a, b]) AS first,
        unnest([a, b, c, b, c]) AS last,
        greatest(a.sent_at, b.sent_at, c.sent_at) AS completed_at,
        a.is_punctual AND b.is_punctual AND c.is_punctual AS is_punctual
    FROM complete_runs
)
WHERE (first.speed_reading + last.speed_reading) / 2 > last.speed_limit
GROUP BY ALL
