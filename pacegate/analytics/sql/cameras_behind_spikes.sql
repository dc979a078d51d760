-- uses: hourly_count_spikes, camera_hours
SELECT
    s.hour_start, s.n_violations, s.previous_count, h.camera_id,
    h.n_violations AS camera_count,
    coalesce(p.n_violations, 0) AS camera_previous_count,
    (camera_count - camera_previous_count)
        / sum(camera_count - camera_previous_count) OVER (PARTITION BY s.hour_start) AS share_of_rise
FROM hourly_count_spikes s
JOIN camera_hours h ON h.hour_start = s.hour_start
LEFT JOIN camera_hours p
    ON p.camera_id = h.camera_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
WHERE s.is_spike AND h.n_violations > coalesce(p.n_violations, 0)
