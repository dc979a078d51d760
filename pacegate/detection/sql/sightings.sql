SELECT DISTINCT car_plate, camera_id, passed_at, position_km
FROM passages JOIN cameras USING (camera_id)
WHERE car_plate IS NOT NULL AND passed_at IS NOT NULL
