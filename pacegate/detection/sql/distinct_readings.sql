-- uses: judged_passages
SELECT
    car_plate, camera_id, passed_at, speed_reading, position_km, speed_limit, is_speeding,
    bool_or(is_punctual) AS is_punctual
FROM judged_passages
GROUP BY ALL
