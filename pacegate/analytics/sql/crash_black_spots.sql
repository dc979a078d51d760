-- uses: camera_segments
WITH located AS (
    SELECT
        s.camera_id_start, s.camera_id_end, s.length_km, round(c.position_km * 1000) AS metre,
        coalesce(bool_or(lower(trim(c.severity)) IN ('serious', 'fatal')), false) AS is_severe
    FROM camera_segments s
    JOIN cameras a ON a.camera_id = s.camera_id_start
    JOIN cameras b ON b.camera_id = s.camera_id_end
    JOIN crashes c ON c.position_km > a.position_km AND c.position_km <= b.position_km
    GROUP BY 1, 2, 3, c.position_km, c.crashed_at, if(c.crashed_at IS NULL, c.report_id, NULL)
),
stretches AS (
    SELECT
        camera_id_start, camera_id_end,
        metre / 1000 AS from_km,
        max(metre) OVER stretch / 1000 AS to_km,
        count(*) OVER stretch AS n_crashes,
        count(*) FILTER (is_severe) OVER stretch AS n_severe_crashes,
        n_crashes / count(*) OVER (PARTITION BY camera_id_end) AS share,
        share * greatest(length_km / 0.5, 1) AS lift
    FROM located
    WINDOW stretch AS (
        PARTITION BY camera_id_end ORDER BY metre RANGE BETWEEN CURRENT ROW AND 499 FOLLOWING
    )
)
SELECT DISTINCT ON (camera_id_end) * FROM stretches ORDER BY n_crashes DESC, from_km
