-- uses: valid_registrations
SELECT
    car_plate,
    (row_number() OVER history)::INT AS period_no,
    registration_date AS valid_from,
    lead(registration_date) OVER history AS valid_to,
    lead(registration_date) OVER history IS NULL AS is_current,
    owner_name, owner_addr, vehicle_type
FROM (
    SELECT * FROM valid_registrations
    QUALIFY row_no = min(row_no) OVER (PARTITION BY car_plate, registration_date)
)
WINDOW history AS (PARTITION BY car_plate ORDER BY registration_date)
