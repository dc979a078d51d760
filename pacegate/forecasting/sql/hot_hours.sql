-- uses: camera_hours
WITH usual AS (
    SELECT camera_id, sum(n_violations) / 672 AS mean_count
    FROM camera_hours
    WHERE hour_start >= TIMESTAMPTZ '2024-01-29' AND hour_start < TIMESTAMPTZ '2024-02-26'
    GROUP BY camera_id
)
SELECT camera_id, hour_start, coalesce(n_violations, 0) > 2 * coalesce(mean_count, 0) AS is_hot
FROM (
    SELECT camera_id, TIMESTAMPTZ '2024-02-26' + to_hours(unnest(range(336))) AS hour_start
    FROM cameras
)
LEFT JOIN camera_hours USING (camera_id, hour_start)
LEFT JOIN usual USING (camera_id)
