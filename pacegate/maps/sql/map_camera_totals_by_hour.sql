-- uses: violation_markers
SELECT
    violation_date, start_hour, camera_id, latitude, longitude,
    count(*) AS n_violations,
    4 + sqrt(count(*)) AS radius,
    least(count(*) / 200, 1) AS intensity,
    (row_number() OVER busiest_first)::INT AS camera_rank
FROM (
    SELECT * FROM violation_markers WHERE start_hour IS NOT NULL
    UNION ALL
    SELECT * REPLACE (-1 AS start_hour) FROM violation_markers
)
GROUP BY violation_date, start_hour, camera_id, latitude, longitude
WINDOW busiest_first AS (PARTITION BY violation_date, start_hour ORDER BY count(*) DESC, camera_id)
