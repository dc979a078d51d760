-- uses: stream_archive_passages
WITH readings AS (
    SELECT DISTINCT topic, car_plate, camera_id, passed_at, speed_reading, speed_limit
    FROM stream_archive_passages LEFT JOIN cameras USING (camera_id)
)
SELECT a, b, c
FROM readings a
JOIN readings b ON b.car_plate = a.car_plate
    AND b.passed_at > a.passed_at AND b.passed_at <= a.passed_at + INTERVAL 10 MINUTES
JOIN readings c ON c.car_plate = b.car_plate
    AND c.passed_at > b.passed_at AND c.passed_at <= b.passed_at + INTERVAL 10 MINUTES
WHERE a.topic = 'camera_event_a' AND b.topic = 'camera_event_b' AND c.topic = 'camera_event_c'
