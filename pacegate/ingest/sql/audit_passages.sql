-- uses: judged_passages
SELECT
    producer_id, camera_id,
    bool_or(speed_limit IS NOT NULL) AS is_known_camera,
    count(*) AS n_rows,
    count(*) FILTER (no_plate) AS n_no_plate,
    count(*) FILTER (passed_at IS NULL) AS n_no_time,
    count(*) FILTER (bad_speed) AS n_bad_speed,
    count(*) FILTER (NOT (no_plate OR passed_at IS NULL OR bad_speed)) AS n_clean,
    count(*) - count(DISTINCT event_id) AS n_resent
FROM (
    SELECT
        *,
        coalesce(trim(car_plate, ' '), '') = '' AS no_plate,
        speed_reading IS NULL OR speed_reading < 0 AS bad_speed
    FROM judged_passages
)
GROUP BY producer_id, camera_id
