SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (
    SELECT
        camera_id,
        lag(passed_at) OVER (PARTITION BY camera_id ORDER BY passed_at) AS silent_from,
        passed_at AS silent_until
    FROM passages SEMI JOIN cameras USING (camera_id)
    WHERE passed_at IS NOT NULL
)
WHERE silent_seconds > 3600
