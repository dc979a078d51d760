-- uses: located_entries
SELECT
    doc_id, entry_no, violation_date, car_plate, violation_type, camera_id, latitude, longitude,
    hour(timestamp_start)::INT AS start_hour,
    strftime(
        if(violation_type = 'instantaneous', timestamp_start, timestamp_end), '%H:%M:%S'
    ) AS time_text,
    measured_speed
FROM located_entries
