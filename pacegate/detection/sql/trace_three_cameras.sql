-- uses: complete_runs
SELECT
    a.car_plate,
    a.camera_id AS camera_id_a, a.passed_at AS timestamp_a,
    a.speed_reading AS speed_reading_a, a.is_speeding AS speed_flag_instant_a,
    (a.speed_reading + b.speed_reading) / 2 AS avg_speed_reading_ab,
    coalesce(avg_speed_reading_ab > b.speed_limit, false) AS speed_flag_average_ab,
    b.camera_id AS camera_id_b, b.passed_at AS timestamp_b,
    b.speed_reading AS speed_reading_b, b.is_speeding AS speed_flag_instant_b,
    (b.speed_reading + c.speed_reading) / 2 AS avg_speed_reading_bc,
    coalesce(avg_speed_reading_bc > c.speed_limit, false) AS speed_flag_average_bc,
    c.camera_id AS camera_id_c, c.passed_at AS timestamp_c,
    c.speed_reading AS speed_reading_c, c.is_speeding AS speed_flag_instant_c
FROM complete_runs
