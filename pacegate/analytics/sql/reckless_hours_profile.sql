-- uses: timed_speeds
SELECT
    isodow(timestamp_start)::INT AS iso_weekday,
    hour(timestamp_start)::INT AS start_hour,
    count(*) AS n_violations,
    count(*) / (SELECT count(*) FROM timed_speeds) AS violation_share,
    count(*) FILTER (measured_speed > 150) AS n_high,
    avg(measured_speed) AS avg_speed,
    quantile_cont(measured_speed, 0.9) AS p90
FROM timed_speeds
GROUP BY iso_weekday, start_hour
