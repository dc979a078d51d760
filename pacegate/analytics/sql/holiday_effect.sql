-- uses: stored_entries
WITH days AS (
    SELECT day, (SELECT count(*) FROM stored_entries WHERE violation_date = day) AS n
    FROM (
        SELECT unnest(
            generate_series(min(violation_date), max(violation_date), INTERVAL 1 DAY)
        )::DATE AS day
        FROM stored_entries
    )
),
ordinary AS (SELECT * FROM days ANTI JOIN holidays ON holiday_date = day)
SELECT
    h.day AS holiday_date,
    h.n AS n_violations,
    count(o.day) AS n_comparison_days,
    avg(o.n) AS usual_count,
    h.n / nullif(avg(o.n), 0) AS lift
FROM days h
SEMI JOIN holidays ON holiday_date = h.day
LEFT JOIN ordinary o ON abs(o.day - h.day) IN (7, 14, 21, 28)
GROUP BY h.day, h.n
