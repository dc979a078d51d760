-- uses: stored_entries
WITH hours AS (
    SELECT date_trunc('hour', timestamp_start) AS hour_start, count(*) AS n
    FROM stored_entries
    WHERE timestamp_start IS NOT NULL
    GROUP BY hour_start
),
looking_back AS (SELECT *, unnest(range(10)) AS age FROM hours)
SELECT
    h.hour_start,
    h.n AS n_violations,
    coalesce(max(earlier.n) FILTER (age = 1), 0) AS previous_count,
    previous_count > 0 AND h.n > 2 * previous_count AS is_spike,
    min(coalesce(earlier.n, 0)) AS min_10h,
    max(earlier.n) AS max_10h,
    avg(coalesce(earlier.n, 0)) AS avg_10h
FROM looking_back h LEFT JOIN hours earlier ON earlier.hour_start = h.hour_start - to_hours(age)
GROUP BY h.hour_start, h.n
