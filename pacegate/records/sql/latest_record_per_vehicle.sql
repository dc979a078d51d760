-- uses: stored_entries
SELECT
    car_plate, violation_date,
    count(DISTINCT doc_id) AS n_documents,
    count(*) AS n_violations,
    max(timestamp_start) AS last_start,
    max(measured_speed) AS max_speed
FROM stored_entries
GROUP BY car_plate, violation_date
QUALIFY violation_date = max(violation_date) OVER (PARTITION BY car_plate)
