SELECT
    doc_id, entry_no::INT AS entry_no, car_plate, violation_date,
    entry.violation_id, entry.violation_type, entry.camera_id_start, entry.camera_id_end,
    entry.timestamp_start, entry.timestamp_end,
    CASE WHEN isfinite(entry.measured_speed) THEN entry.measured_speed END AS measured_speed
FROM (
    SELECT *, unnest(violations) AS entry, generate_subscripts(violations, 1) AS entry_no
    FROM violation_docs
)
WHERE entry IS NOT NULL
