-- uses: stored_entries
SELECT
    violation_date,
    (row_number() OVER fastest_first)::INT AS speed_rank,
    doc_id, entry_no, car_plate, violation_id, violation_type, timestamp_start, measured_speed
FROM stored_entries
WHERE measured_speed IS NOT NULL
WINDOW fastest_first AS (PARTITION BY violation_date ORDER BY measured_speed DESC, doc_id, entry_no)
QUALIFY speed_rank <= 10
