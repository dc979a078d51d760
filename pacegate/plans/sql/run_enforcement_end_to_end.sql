-- uses: past_violations, detected_violations, load_vehicle_registry
SELECT
    violation_date,
    count(DISTINCT car_plate) AS n_records,
    count(*) FILTER (violation_type = 'instantaneous') AS n_instantaneous,
    count(*) FILTER (violation_type = 'average') AS n_average,
    count(DISTINCT car_plate) FILTER (registration_date IS NULL) AS n_unregistered
FROM (SELECT * FROM past_violations UNION SELECT * EXCLUDE (speed_limit) FROM detected_violations)
LEFT JOIN load_vehicle_registry USING (car_plate)
GROUP BY violation_date
