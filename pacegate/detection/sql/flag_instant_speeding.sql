-- uses: judged_passages
SELECT event_id, car_plate, camera_id, passed_at, speed_reading, speed_limit, is_speeding
FROM judged_passages
