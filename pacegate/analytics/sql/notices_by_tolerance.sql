SELECT tolerance, count(car_plate) AS n_notices, count(DISTINCT car_plate) AS n_vehicles
FROM range(21) AS tolerances(tolerance)
LEFT JOIN (
    SELECT DISTINCT car_plate, camera_id, passed_at, speed_reading, speed_limit
    FROM passages JOIN cameras USING (camera_id)
    WHERE car_plate IS NOT NULL AND passed_at IS NOT NULL AND isfinite(speed_reading)
) ON speed_reading - speed_limit > tolerance
GROUP BY tolerance
