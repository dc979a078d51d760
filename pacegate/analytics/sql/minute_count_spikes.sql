-- uses: stored_entries
SELECT *, coalesce(n_violations > 2 * previous_count, false) AS is_spike
FROM (
    SELECT
        date_trunc('minute', timestamp_start) AS minute_start,
        count(*) AS n_violations,
        lag(count(*)) OVER (ORDER BY minute_start) AS previous_count
    FROM stored_entries
    WHERE timestamp_start IS NOT NULL
    GROUP BY minute_start
)
