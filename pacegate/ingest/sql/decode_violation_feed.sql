-- uses: feed_entries
SELECT
    msg_id,
    (row_number() OVER (PARTITION BY msg_id ORDER BY timestamp_start, entry_no))::INT AS seq,
    * EXCLUDE (msg_id, received_at, entry_no)
FROM feed_entries
