-- uses: camera_hours, camera_segments
WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY hour_start, camera_id) AS cell
    FROM camera_hours
    QUALIFY n_violations > 2 * avg(n_violations) OVER (PARTITION BY camera_id)
),
touches AS (
    SELECT a.cell, b.cell AS other
    FROM hot a
    JOIN hot b ON b.camera_id = a.camera_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
    UNION
    SELECT a.cell, b.cell
    FROM hot a
    JOIN camera_segments ON camera_id_start = a.camera_id
    JOIN hot b ON b.camera_id = camera_id_end AND b.hour_start = a.hour_start
),
links AS (SELECT cell, other FROM touches UNION SELECT other, cell FROM touches),
reached AS (
    SELECT cell, cell AS other FROM hot
    UNION
    SELECT reached.cell, links.other FROM reached JOIN links ON links.cell = reached.other
)
SELECT
    min(hour_start) AS first_hour,
    arg_min(camera_id, cell) AS first_camera_id,
    max(hour_start) AS last_hour,
    count(*) AS n_camera_hours,
    count(DISTINCT camera_id) AS n_cameras,
    sum(n_violations)::BIGINT AS n_violations,
    min(position_km) AS from_km,
    max(position_km) AS to_km
FROM hot JOIN (SELECT cell, min(other) AS corridor FROM reached GROUP BY cell) USING (cell)
GROUP BY corridor
