SELECT
    camera_id, speed_limit,
    count(*) AS n_readings,
    min(speed_reading) AS min_speed,
    avg(speed_reading) AS avg_speed,
    max(speed_reading) AS max_speed,
    quantile_cont(speed_reading, 0.5) AS p50,
    quantile_cont(speed_reading, 0.75) AS p75,
    quantile_cont(speed_reading, 0.9) AS p90
FROM passages JOIN cameras USING (camera_id)
WHERE isfinite(speed_reading)
GROUP BY camera_id, speed_limit
