WITH registered AS (
    SELECT DISTINCT car_plate, upper(regexp_replace(car_plate, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM vehicle_registrations
    WHERE car_plate IS NOT NULL
),
unknown AS (
    SELECT
        car_plate,
        count(DISTINCT event_id) AS n_passages,
        min(passed_at) AS first_seen,
        max(passed_at) AS last_seen
    FROM passages ANTI JOIN registered USING (car_plate)
    WHERE car_plate IS NOT NULL
    GROUP BY car_plate
)
SELECT
    u.*,
    count(r.car_plate) AS n_candidates,
    CASE WHEN count(r.car_plate) = 1 THEN min(r.car_plate) END AS likely_plate
FROM unknown u
LEFT JOIN registered r
    ON r.plain <> '' AND r.plain = upper(regexp_replace(u.car_plate, '[^A-Za-z0-9]', '', 'g'))
GROUP BY ALL
