-- uses: feed_entries
SELECT
    camera_id,
    date_trunc('hour', timestamp_start) AS hour_start,
    count(*) AS n_violations,
    count(*) > 5 AS is_hotspot
FROM (
    SELECT DISTINCT violation_id, camera_id, timestamp_start
    FROM feed_entries
    JOIN cameras ON camera_id = if(violation_type = 'instantaneous', camera_id_start, camera_id_end)
)
GROUP BY camera_id, hour_start
