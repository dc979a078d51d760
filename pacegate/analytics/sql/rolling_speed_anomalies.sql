-- uses: timed_speeds
SELECT
    *,
    CASE
        WHEN seq <= 10 THEN NULL
        WHEN measured_speed > 1.5 * lag(rolling_mean) OVER (ORDER BY seq) THEN 'spike'
        WHEN measured_speed < 0.6 * lag(rolling_mean) OVER (ORDER BY seq) THEN 'drop'
    END AS anomaly
FROM (
    SELECT
        doc_id, entry_no, row_number() OVER series AS seq, timestamp_start, measured_speed,
        avg(measured_speed) OVER (series ROWS 9 PRECEDING) AS rolling_mean
    FROM timed_speeds
    WINDOW series AS (ORDER BY timestamp_start, doc_id, entry_no)
)
