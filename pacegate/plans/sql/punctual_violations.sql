-- uses: traced_violations
SELECT v.* EXCLUDE (found_at), c.speed_limit
FROM traced_violations v JOIN cameras c ON c.camera_id = coalesce(camera_id_end, camera_id_start)
WHERE found_at IS NOT NULL
