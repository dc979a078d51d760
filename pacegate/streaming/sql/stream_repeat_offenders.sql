-- uses: feed_entries
SELECT
    car_plate,
    count(*) OVER (PARTITION BY car_plate) AS n_violations,
    msg_id AS flagged_msg_id,
    received_at AS flagged_at
FROM (
    SELECT car_plate, msg_id, received_at
    FROM feed_entries
    WHERE car_plate IS NOT NULL AND violation_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY car_plate, violation_id ORDER BY received_at, msg_id
    ) = 1
)
QUALIFY row_number() OVER (PARTITION BY car_plate ORDER BY received_at, msg_id) = 6
