-- uses: stored_entries
SELECT
    *,
    CASE
        WHEN camera_id_start = camera_id_end THEN 'both'
        WHEN camera_id_start = 156 THEN 'start'
        ELSE 'end'
    END AS camera_role
FROM stored_entries
WHERE 156 IN (camera_id_start, camera_id_end)
