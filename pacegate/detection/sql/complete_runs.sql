-- uses: judged_passages
SELECT a, b, c
FROM judged_passages a
JOIN judged_passages b ON b.car_plate = a.car_plate
    AND b.passed_at > a.passed_at AND b.passed_at <= a.passed_at + INTERVAL 10 MINUTES
JOIN judged_passages c ON c.car_plate = b.car_plate
    AND c.passed_at > b.passed_at AND c.passed_at <= b.passed_at + INTERVAL 10 MINUTES
WHERE a.producer_id = 'A' AND b.producer_id = 'B' AND c.producer_id = 'C'
