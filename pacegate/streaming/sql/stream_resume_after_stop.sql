-- uses: traced_violations
SELECT
    car_plate, violation_date,
    count(*) AS n_final,
    count(*) FILTER (found_at < TIMESTAMPTZ '2024-02-24 08:00:00+00') AS n_at_stop
FROM traced_violations
WHERE found_at IS NOT NULL
GROUP BY car_plate, violation_date
