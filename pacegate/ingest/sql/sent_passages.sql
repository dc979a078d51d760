-- uses: judged_passages
SELECT
    'camera_event_' || lower(producer_id) AS topic, car_plate AS msg_key,
    event_id, batch_id, car_plate, camera_id, passed_at, speed_reading
FROM judged_passages
WHERE car_plate IS NOT NULL AND passed_at IS NOT NULL AND producer_id IN ('A', 'B', 'C')
