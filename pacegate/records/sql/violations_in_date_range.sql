-- uses: stored_entries
SELECT * FROM stored_entries
WHERE violation_date BETWEEN DATE '2023-12-01' AND DATE '2024-01-31'
