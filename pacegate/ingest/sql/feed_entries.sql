WITH elements AS (
    SELECT
        msg_id, received_at, document,
        unnest(document -> '$.violations[*]') AS entry,
        generate_subscripts(document -> '$.violations[*]', 1) AS entry_no
    FROM (SELECT *, try_cast(payload AS JSON) AS document FROM feed_messages)
)
SELECT
    msg_id, received_at, entry_no,
    document ->> 'car_plate' AS car_plate,
    try_cast(document ->> '$.date."$date"' AS TIMESTAMPTZ)::DATE AS violation_date,
    entry ->> 'violation_id' AS violation_id,
    entry ->> 'type' AS violation_type,
    try_cast(regexp_extract(entry ->> 'camera_id_start', '^\d{1,18}$') AS BIGINT)
        AS camera_id_start,
    try_cast(regexp_extract(entry ->> 'camera_id_end', '^\d{1,18}$') AS BIGINT)
        AS camera_id_end,
    try_cast(entry ->> '$.timestamp_start."$date"' AS TIMESTAMPTZ) AS timestamp_start,
    try_cast(entry ->> '$.timestamp_end."$date"' AS TIMESTAMPTZ) AS timestamp_end,
    CASE
        WHEN json_type(entry -> 'measured_speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND isfinite(try_cast(entry -> 'measured_speed' AS DOUBLE))
        THEN try_cast(entry -> 'measured_speed' AS DOUBLE)
    END AS measured_speed
FROM elements
WHERE timestamp_start IS NOT NULL
