-- uses: located_entries
SELECT
    camera_id,
    count(*) AS n_hours,
    avg(n) AS avg_count,
    avg(p90) AS avg_p90,
    CASE WHEN count(*) >= 3 AND min(n) < max(n) AND min(p90) < max(p90) THEN corr(n, p90) END
        AS correlation
FROM (
    SELECT camera_id, count(*) AS n, quantile_cont(measured_speed, 0.9) AS p90
    FROM located_entries
    WHERE hour_start IS NOT NULL AND measured_speed IS NOT NULL
    GROUP BY camera_id, hour_start
)
GROUP BY camera_id
