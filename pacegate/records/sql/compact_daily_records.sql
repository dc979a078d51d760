-- uses: distinct_stored_violations
SELECT
    car_plate, violation_date, n_documents,
    count(*) AS n_violations,
    sum(copies - 1)::BIGINT AS n_removed,
    list(
        struct_pack(
            violation_id, violation_type, camera_id_start, camera_id_end,
            timestamp_start, timestamp_end, measured_speed
        )
        ORDER BY
            timestamp_start NULLS FIRST, timestamp_end NULLS FIRST,
            camera_id_start NULLS FIRST, camera_id_end NULLS FIRST,
            measured_speed NULLS FIRST, violation_type NULLS FIRST
    ) AS violations
FROM distinct_stored_violations
JOIN (
    SELECT car_plate, violation_date, count(*) AS n_documents FROM violation_docs GROUP BY ALL
) USING (car_plate, violation_date)
GROUP BY car_plate, violation_date, n_documents
