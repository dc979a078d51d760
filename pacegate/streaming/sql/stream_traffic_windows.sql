-- uses: distinct_readings
SELECT
    camera_id, window_start,
    count(*) AS n_passages,
    count(*) FILTER (is_speeding) AS n_speeding,
    avg(speed_reading) AS avg_speed,
    max(speed_reading) AS max_speed
FROM (
    SELECT
        *, time_bucket(INTERVAL 5 MINUTES, passed_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM distinct_readings
    WHERE is_punctual AND speed_reading IS NOT NULL AND speed_limit IS NOT NULL
)
GROUP BY camera_id, window_start
