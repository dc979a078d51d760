-- uses: judged_passages
SELECT DISTINCT car_plate, camera_id, passed_at
FROM judged_passages a
WHERE is_punctual AND producer_id = 'A' AND car_plate IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM judged_passages b
    WHERE b.is_punctual AND b.producer_id = 'B' AND b.car_plate = a.car_plate
        AND b.passed_at > a.passed_at AND b.passed_at <= a.passed_at + INTERVAL 10 MINUTES
)
