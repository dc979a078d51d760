-- uses: timed_speeds
SELECT
    violation_date,
    count(*) AS n_violations,
    min(measured_speed) AS min_speed,
    first(timestamp_start ORDER BY measured_speed, timestamp_start) AS min_at,
    max(measured_speed) AS max_speed,
    first(timestamp_start ORDER BY measured_speed DESC, timestamp_start) AS max_at,
    avg(measured_speed) AS avg_speed,
    quantile_cont(measured_speed, 0.5) AS p50,
    quantile_cont(measured_speed, 0.75) AS p75,
    quantile_cont(measured_speed, 0.9) AS p90,
    count(*) FILTER (measured_speed > 150) AS n_high,
    count(*) FILTER (measured_speed < 10) AS n_low
FROM timed_speeds
GROUP BY violation_date
