-- uses: map_segments_by_day, map_camera_totals_by_hour, map_centres_by_day
SELECT
    layer, camera_id, latitude, longitude, end_camera_id, end_latitude, end_longitude,
    n_violations, intensity, radius, car_plate, violation_type, time_text, measured_speed
FROM (
    SELECT 'marker' AS layer, * FROM violation_markers
    UNION ALL BY NAME
    SELECT 'hotspot' AS layer, * FROM map_camera_totals_by_hour WHERE start_hour = -1
    UNION ALL BY NAME
    SELECT
        'segment' AS layer, *, camera_id_start AS camera_id, camera_id_end AS end_camera_id,
        start_latitude AS latitude, start_longitude AS longitude
    FROM map_segments_by_day
    UNION ALL BY NAME
    SELECT 'centre' AS layer, * FROM map_centres_by_day WHERE n_cameras > 0
)
WHERE violation_date = DATE '2024-01-31'
