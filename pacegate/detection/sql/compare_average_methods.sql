-- uses: matched_readings
SELECT
    camera_id_start, camera_id_end,
    count(*) AS n_traversals,
    count(*) FILTER (mean_speed > speed_limit AND distance_speed > speed_limit) AS n_both,
    count(*) FILTER (mean_speed > speed_limit AND distance_speed <= speed_limit) AS n_mean_only,
    count(*) FILTER (mean_speed <= speed_limit AND distance_speed > speed_limit) AS n_distance_only,
    count(*) FILTER (mean_speed <= speed_limit AND distance_speed <= speed_limit) AS n_neither,
    avg(mean_speed) AS avg_mean_speed,
    avg(distance_speed) AS avg_distance_speed
FROM matched_readings
WHERE mean_speed IS NOT NULL
GROUP BY camera_id_start, camera_id_end
