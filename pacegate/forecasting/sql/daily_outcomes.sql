-- uses: located_entries
WITH counts AS (SELECT camera_id, violation_date, count(*) AS n FROM located_entries GROUP BY ALL)
SELECT
    c.camera_id,
    DATE '2024-02-26' + ahead AS forecast_date,
    coalesce(own.n, 0) AS actual,
    coalesce(last_week.n, 0) AS baseline
FROM (SELECT camera_id, unnest(range(14))::INT AS ahead FROM cameras) c
LEFT JOIN counts own
    ON own.camera_id = c.camera_id AND own.violation_date = DATE '2024-02-26' + ahead
LEFT JOIN counts last_week ON last_week.camera_id = c.camera_id
    AND last_week.violation_date = DATE '2024-02-19' + ahead % 7
