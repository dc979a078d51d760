WITH readings AS (
    SELECT station_km, observed_at, arg_max(rain_mm, reading_id) AS rain_mm
    FROM weather_readings
    WHERE observed_at IS NOT NULL AND isfinite(station_km) AND isfinite(rain_mm)
    GROUP BY station_km, observed_at
),
sites AS (
    SELECT
        camera_id, speed_limit,
        (
            SELECT station_km FROM readings
            ORDER BY abs(station_km - position_km), station_km LIMIT 1
        ) AS station_km
    FROM cameras
),
measured AS (
    SELECT * FROM passages JOIN sites USING (camera_id)
    WHERE passed_at IS NOT NULL AND isfinite(speed_reading)
)
SELECT
    camera_id,
    CASE
        WHEN observed_at IS NULL OR passed_at >= observed_at + INTERVAL 3 HOURS THEN 'unknown'
        WHEN rain_mm > 0 THEN 'rain'
        ELSE 'dry'
    END AS weather,
    count(*) AS n_passages,
    count(*) FILTER (speed_reading > speed_limit) AS n_speeding,
    n_speeding / n_passages AS speeding_share,
    avg(speed_reading) AS avg_speed
FROM measured m
ASOF LEFT JOIN readings r ON r.station_km = m.station_km AND r.observed_at <= m.passed_at
GROUP BY camera_id, weather
