-- uses: stored_entries, traced_violations
SELECT car_plate, violation_date, count(*) AS n_violations, count(*) FILTER (is_new) AS n_added
FROM (
    SELECT * EXCLUDE (is_new), bool_and(is_new) AS is_new
    FROM (
        SELECT * EXCLUDE (doc_id, entry_no, violation_id), false AS is_new FROM stored_entries
        UNION ALL BY NAME
        SELECT * EXCLUDE (found_at), true AS is_new FROM traced_violations
        WHERE found_at IS NOT NULL
    )
    GROUP BY ALL
)
GROUP BY car_plate, violation_date
