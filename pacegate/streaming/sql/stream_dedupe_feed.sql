-- uses: feed_entries
SELECT violation_id, msg_id, car_plate, violation_type, timestamp_start, measured_speed
FROM feed_entries
WHERE violation_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY violation_id ORDER BY received_at, msg_id, entry_no) = 1
