-- uses: stored_entries
SELECT * FROM stored_entries
WHERE violation_id = '7c1d4e52-0b9a-4f36-8d21-6a5f3e90c4b7'
