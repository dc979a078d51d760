-- uses: stored_entries
SELECT * FROM stored_entries WHERE timestamp_start IS NOT NULL AND measured_speed IS NOT NULL
