-- uses: stored_entries
SELECT
    doc_id, car_plate, violation_date,
    count(*) AS n_violations,
    min(timestamp_start) AS first_start,
    max(timestamp_start) AS last_start,
    row_number() OVER (ORDER BY min(timestamp_start), doc_id) AS send_order
FROM stored_entries
GROUP BY doc_id, car_plate, violation_date
HAVING last_start > TIMESTAMPTZ '2024-01-01 00:00:00+00'
