-- uses: decode_camera_messages
SELECT DISTINCT
    d.topic, event_id, car_plate, camera_id, passed_at,
    passed_at::DATE AS passed_date, speed_reading
FROM decode_camera_messages d JOIN camera_messages USING (msg_id)
WHERE received_at BETWEEN passed_at AND passed_at + INTERVAL 24 HOURS
