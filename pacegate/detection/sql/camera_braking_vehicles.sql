-- uses: matched_readings
SELECT
    car_plate,
    count(*) AS n_traversals,
    count(*) FILTER (is_evasive) AS n_evasive,
    n_evasive / n_traversals AS evasive_share,
    max(distance_speed) FILTER (is_evasive) AS max_distance_speed
FROM (
    SELECT *, NOT has_fast_reading AND distance_speed > speed_limit AS is_evasive
    FROM matched_readings
    WHERE mean_speed IS NOT NULL
)
GROUP BY car_plate
HAVING n_evasive > 0
