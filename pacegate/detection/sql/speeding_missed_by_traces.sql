-- uses: complete_runs
SELECT car_plate, producer_id, camera_id, passed_at, speed_reading, speed_limit
FROM judged_passages
WHERE is_speeding AND car_plate IS NOT NULL AND passed_at IS NOT NULL
EXCEPT
SELECT p.car_plate, p.producer_id, p.camera_id, p.passed_at, p.speed_reading, p.speed_limit
FROM (SELECT unnest([a, b, c]) AS p FROM complete_runs)
