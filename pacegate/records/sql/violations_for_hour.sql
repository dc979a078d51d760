-- uses: stored_entries
SELECT * FROM stored_entries
WHERE violation_date = DATE '2024-01-31' AND hour(timestamp_start) = 18
