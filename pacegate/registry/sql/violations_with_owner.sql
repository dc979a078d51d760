-- uses: stored_entries, load_vehicle_registry
SELECT
    doc_id, entry_no, e.car_plate, violation_date, violation_id, violation_type,
    r.car_plate IS NOT NULL AS is_registered, owner_name, owner_addr, vehicle_type
FROM stored_entries e LEFT JOIN load_vehicle_registry r ON r.car_plate = e.car_plate
