-- uses: distinct_readings, load_vehicle_registry
SELECT car_plate, camera_id, passed_at, speed_reading, speed_limit, owner_name, owner_addr
FROM distinct_readings LEFT JOIN load_vehicle_registry USING (car_plate)
WHERE is_punctual AND is_speeding AND car_plate IS NOT NULL
