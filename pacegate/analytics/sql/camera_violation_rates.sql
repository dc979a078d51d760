-- uses: distinct_readings
SELECT *, (row_number() OVER (ORDER BY speeding_share DESC NULLS LAST, camera_id))::INT AS risk_rank
FROM (
    SELECT
        c.camera_id, c.position_km, c.speed_limit,
        count(speed_reading) AS n_passages,
        count(*) FILTER (is_speeding) AS n_speeding,
        count(DISTINCT car_plate) AS n_vehicles,
        count(DISTINCT car_plate) FILTER (is_speeding) AS n_speeding_vehicles,
        n_speeding / nullif(n_passages, 0) AS speeding_share
    FROM cameras c
    LEFT JOIN distinct_readings r ON r.camera_id = c.camera_id AND speed_reading IS NOT NULL
    GROUP BY c.camera_id, c.position_km, c.speed_limit
)
