-- uses: stored_entries, load_vehicle_registry
SELECT
    CASE
        WHEN r.car_plate IS NULL THEN 'unregistered'
        WHEN vehicle_type IN ('Sedan', 'SUV', 'Coupe', 'Hatchback', 'Truck') THEN vehicle_type
        ELSE 'other'
    END AS vehicle_class,
    count(DISTINCT coalesce(r.car_plate, e.car_plate)) AS n_vehicles,
    count(DISTINCT e.car_plate) AS n_offenders,
    count(e.car_plate) AS n_violations,
    n_violations / n_vehicles AS violations_per_vehicle,
    avg(measured_speed) AS avg_speed
FROM load_vehicle_registry r FULL JOIN stored_entries e ON r.car_plate = e.car_plate
GROUP BY vehicle_class
