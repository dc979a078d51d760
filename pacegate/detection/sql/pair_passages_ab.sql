-- uses: judged_passages
SELECT
    a.car_plate,
    a.event_id AS event_id_a, a.camera_id AS camera_id_a, a.passed_at AS timestamp_a,
    b.event_id AS event_id_b, b.camera_id AS camera_id_b, b.passed_at AS timestamp_b,
    (a.speed_reading + b.speed_reading) / 2 AS avg_speed_reading_ab,
    coalesce(avg_speed_reading_ab > b.speed_limit, false) AS speed_flag_average_ab
FROM judged_passages a
JOIN judged_passages b ON b.car_plate = a.car_plate
    AND b.passed_at > a.passed_at AND b.passed_at <= a.passed_at + INTERVAL 10 MINUTES
WHERE a.producer_id = 'A' AND b.producer_id = 'B'
