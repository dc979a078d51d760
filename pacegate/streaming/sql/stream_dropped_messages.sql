-- uses: decode_camera_messages
SELECT
    m.msg_id, m.topic, m.received_at, m.payload, d.passed_at,
    (epoch_us(m.received_at) - epoch_us(d.passed_at)) / 1e6 AS delay_seconds,
    CASE
        WHEN json_type(try_cast(m.payload AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN d.passed_at IS NULL THEN 'no_time'
        WHEN delay_seconds < 0 THEN 'early'
        WHEN delay_seconds > 24 * 3600 THEN 'late'
        WHEN d.car_plate IS NULL THEN 'no_plate'
    END AS reason
FROM camera_messages m JOIN decode_camera_messages d USING (msg_id)
WHERE reason IS NOT NULL
