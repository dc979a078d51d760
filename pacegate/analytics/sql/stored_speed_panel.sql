-- uses: timed_speeds
WITH latest AS (
    SELECT DISTINCT violation_id, timestamp_start, measured_speed
    FROM timed_speeds
    ORDER BY timestamp_start DESC, violation_id DESC NULLS LAST, measured_speed DESC
    LIMIT 100
),
panel AS (
    SELECT
        (row_number() OVER series)::INT AS seq, *,
        avg(measured_speed) OVER (series ROWS 9 PRECEDING) AS rolling_mean
    FROM latest
    WINDOW series AS (ORDER BY timestamp_start, violation_id NULLS FIRST, measured_speed)
)
SELECT
    *,
    CASE WHEN measured_speed > 150 THEN 'high' WHEN measured_speed < 10 THEN 'low' ELSE 'normal' END
        AS band,
    CASE
        WHEN seq <= 10 THEN NULL
        WHEN measured_speed > 1.5 * lag(rolling_mean) OVER (ORDER BY seq) THEN 'spike'
        WHEN measured_speed < 0.6 * lag(rolling_mean) OVER (ORDER BY seq) THEN 'drop'
    END AS anomaly,
    row_number() OVER (ORDER BY measured_speed, seq) = 1 AS is_min,
    row_number() OVER (ORDER BY measured_speed DESC, seq) = 1 AS is_max,
    avg(measured_speed) OVER () AS avg_speed,
    quantile_cont(measured_speed, 0.5) OVER () AS p50,
    quantile_cont(measured_speed, 0.75) OVER () AS p75,
    quantile_cont(measured_speed, 0.9) OVER () AS p90
FROM panel
