-- uses: valid_registrations
SELECT car_plate, owner_name, owner_addr, vehicle_type, registration_date
FROM valid_registrations
QUALIFY row_number() OVER (PARTITION BY car_plate ORDER BY registration_date DESC, row_no) = 1
