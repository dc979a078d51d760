-- uses: traced_violations
SELECT
    car_plate, violation_date,
    count(*) AS n_violations,
    list(
        struct_pack(
            violation_type, camera_id_start, camera_id_end,
            timestamp_start, timestamp_end, measured_speed
        )
        ORDER BY
            timestamp_start, timestamp_end NULLS FIRST,
            camera_id_start NULLS FIRST, camera_id_end NULLS FIRST, measured_speed
    ) AS violations
FROM traced_violations
GROUP BY car_plate, violation_date
