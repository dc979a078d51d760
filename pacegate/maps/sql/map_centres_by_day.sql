-- uses: stored_entries
SELECT
    violation_date,
    count(camera_id) AS n_cameras,
    avg(latitude) AS latitude,
    avg(longitude) AS longitude
FROM (SELECT DISTINCT violation_date, camera_id_start FROM stored_entries)
LEFT JOIN cameras ON camera_id = camera_id_start
GROUP BY violation_date
