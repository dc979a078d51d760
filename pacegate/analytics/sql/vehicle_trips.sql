-- uses: distinct_readings
WITH steps AS (
    SELECT *, passed_at > lag(passed_at) OVER route + INTERVAL 30 MINUTES AS begins_trip
    FROM distinct_readings
    WHERE car_plate IS NOT NULL AND passed_at IS NOT NULL AND position_km IS NOT NULL
    WINDOW route AS (PARTITION BY car_plate ORDER BY passed_at)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (begins_trip) OVER (PARTITION BY car_plate ORDER BY passed_at) AS trip,
        (passed_at, position_km, camera_id) AS place
    FROM steps
)
SELECT
    car_plate,
    min(passed_at) AS started_at,
    max(passed_at) AS ended_at,
    arg_min(camera_id, place) AS first_camera_id,
    arg_max(camera_id, place) AS last_camera_id,
    count(*) AS n_passages,
    arg_max(position_km, place) - arg_min(position_km, place) AS distance_km,
    distance_km / nullif((epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9, 0) AS avg_speed,
    max(speed_reading) AS max_reading,
    count(*) FILTER (is_speeding) AS n_speeding
FROM numbered
GROUP BY car_plate, trip
