-- uses: stored_entries
SELECT
    * EXCLUDE (doc_id, entry_no, violation_id),
    min(violation_id) AS violation_id,
    count(*) AS copies
FROM stored_entries
GROUP BY ALL
