-- uses: camera_hours
WITH rising AS (
    SELECT h.camera_id, h.hour_start, h.n_violations, coalesce(p.n_violations, 0) AS n_before
    FROM camera_hours h
    LEFT JOIN camera_hours p
        ON p.camera_id = h.camera_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
    WHERE h.n_violations > coalesce(p.n_violations, 0)
)
SELECT
    camera_id,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(*) AS n_hours,
    arg_min(n_before, hour_start) AS base_count,
    arg_max(n_violations, hour_start) AS peak_count
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER in_time) AS run
    FROM rising
    WINDOW in_time AS (PARTITION BY camera_id ORDER BY hour_start)
)
GROUP BY camera_id, run
HAVING n_hours >= 2
