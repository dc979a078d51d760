-- uses: sightings, camera_segments
SELECT
    camera_id_start, camera_id_end, travel_date,
    count(*) AS n_entered,
    count(seconds) AS n_matched,
    count(seconds) / count(*) AS match_rate,
    quantile_cont(seconds, 0.5) AS p50_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds
FROM (
    SELECT
        camera_id_start, camera_id_end, s.passed_at::DATE AS travel_date,
        (epoch_us(min(t.passed_at)) - epoch_us(s.passed_at)) / 1e6 AS seconds
    FROM sightings s
    JOIN camera_segments ON camera_id_start = s.camera_id
    LEFT JOIN sightings t ON t.car_plate = s.car_plate AND t.camera_id = camera_id_end
        AND t.passed_at > s.passed_at AND t.passed_at <= s.passed_at + INTERVAL 10 MINUTES
    GROUP BY camera_id_start, camera_id_end, s.car_plate, s.passed_at
)
GROUP BY camera_id_start, camera_id_end, travel_date
