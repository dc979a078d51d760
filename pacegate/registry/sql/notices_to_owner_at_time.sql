-- uses: stored_entries, valid_registrations
SELECT
    doc_id, entry_no, e.car_plate, violation_id, timestamp_start,
    r.owner_name, r.owner_addr, r.registration_date,
    EXISTS (
        SELECT 1 FROM valid_registrations later
        WHERE later.car_plate = e.car_plate AND later.registration_date > e.timestamp_start
    ) AS sold_since
FROM stored_entries e
LEFT JOIN valid_registrations r
    ON r.car_plate = e.car_plate AND r.registration_date <= e.timestamp_start
WHERE timestamp_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doc_id, entry_no ORDER BY r.registration_date DESC, r.row_no
) = 1
