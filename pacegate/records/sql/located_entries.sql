-- uses: stored_entries
SELECT e.*, c.*, date_trunc('hour', timestamp_start) AS hour_start
FROM stored_entries e
JOIN cameras c ON c.camera_id = if(violation_type = 'instantaneous', camera_id_start, camera_id_end)
