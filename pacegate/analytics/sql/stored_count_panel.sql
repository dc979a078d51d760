-- uses: stored_entries
SELECT
    *,
    greatest(n_violations / max(n_violations) OVER (), 0.2) AS weight,
    row_number() OVER (ORDER BY n_violations, minute_start) = 1 AS is_min,
    row_number() OVER (ORDER BY n_violations DESC, minute_start) = 1 AS is_max,
    avg(n_violations) OVER () AS avg_count,
    coalesce(n_violations > 2 * lag(n_violations) OVER (ORDER BY minute_start), false) AS is_spike
FROM (
    SELECT date_trunc('minute', timestamp_start) AS minute_start, count(*) AS n_violations
    FROM (SELECT DISTINCT violation_id, timestamp_start, measured_speed FROM stored_entries)
    WHERE timestamp_start IS NOT NULL
    GROUP BY minute_start
    ORDER BY minute_start DESC
    LIMIT 10
)
