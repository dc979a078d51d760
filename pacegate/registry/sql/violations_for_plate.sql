-- uses: stored_entries, load_vehicle_registry
SELECT e.*, r.owner_name, r.owner_addr
FROM stored_entries e LEFT JOIN load_vehicle_registry r USING (car_plate)
WHERE e.car_plate = 'AOA 1'
