-- uses: hourly_count_spikes
SELECT
    TIMESTAMPTZ '2024-02-26' + to_hours(ahead) AS hour_start,
    coalesce(own.n_violations, 0) AS actual,
    coalesce(last_week.n_violations, 0) AS baseline
FROM range(336) hours(ahead)
LEFT JOIN hourly_count_spikes own ON own.hour_start = TIMESTAMPTZ '2024-02-26' + to_hours(ahead)
LEFT JOIN hourly_count_spikes last_week
    ON last_week.hour_start = TIMESTAMPTZ '2024-02-19' + to_hours(ahead % 168)
