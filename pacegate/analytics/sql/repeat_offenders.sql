-- uses: stored_entries
SELECT
    car_plate,
    count(*) AS n_violations,
    min(timestamp_start) AS first_start,
    max(timestamp_start) AS last_start,
    max(measured_speed) AS max_speed,
    rank() OVER (ORDER BY count(*) DESC) AS priority_rank
FROM (
    SELECT DISTINCT * EXCLUDE (doc_id, entry_no, violation_date, violation_id) FROM stored_entries
)
GROUP BY car_plate
HAVING count(*) > 5
