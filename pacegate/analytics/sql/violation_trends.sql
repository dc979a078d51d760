-- uses: stored_entries
WITH periods AS (
    SELECT
        grain,
        date_trunc(grain, violation_date)::DATE AS period_start,
        count(*) AS n_violations,
        count(*) FILTER (violation_type = 'instantaneous') AS n_instantaneous,
        count(*) FILTER (violation_type = 'average') AS n_average,
        count(DISTINCT car_plate) AS n_vehicles
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM stored_entries)
    GROUP BY grain, period_start
)
SELECT p.*, coalesce(earlier.n_violations, 0) AS previous_count
FROM periods p
LEFT JOIN periods earlier
    ON earlier.grain = p.grain AND earlier.period_start = date_trunc(p.grain, p.period_start - 1)
