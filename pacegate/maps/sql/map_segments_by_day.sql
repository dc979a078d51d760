-- uses: stored_entries
SELECT
    violation_date, camera_id_start, camera_id_end,
    s.latitude AS start_latitude, s.longitude AS start_longitude,
    t.latitude AS end_latitude, t.longitude AS end_longitude,
    count(*) AS n_violations,
    least(count(*) / 200, 1) AS intensity
FROM stored_entries
JOIN cameras s ON s.camera_id = camera_id_start
JOIN cameras t ON t.camera_id = camera_id_end
WHERE violation_type = 'average'
GROUP BY ALL
