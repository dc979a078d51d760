SELECT
    msg_id, topic,
    event ->> 'event_id' AS event_id,
    CASE
        WHEN json_type(event -> 'batch_id') LIKE '%BIGINT'
        THEN try_cast(event -> 'batch_id' AS BIGINT)
    END AS batch_id,
    event ->> 'car_plate' AS car_plate,
    CASE
        WHEN json_type(event -> 'camera_id') LIKE '%BIGINT'
        THEN try_cast(event -> 'camera_id' AS BIGINT)
    END AS camera_id,
    try_cast(regexp_extract(event ->> 'timestamp', '^[\d-]{10}T.+') AS TIMESTAMPTZ) AS passed_at,
    CASE
        WHEN json_type(event -> 'speed_reading') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND isfinite(try_cast(event -> 'speed_reading' AS DOUBLE))
        THEN try_cast(event -> 'speed_reading' AS DOUBLE)
    END AS speed_reading,
    event ->> 'producer_id' AS producer_id,
    try_cast(regexp_extract(event ->> 'sent_at', '^[\d-]{10}T.+') AS TIMESTAMPTZ) AS sent_at
FROM (SELECT *, try_cast(payload AS JSON) AS event FROM camera_messages)
