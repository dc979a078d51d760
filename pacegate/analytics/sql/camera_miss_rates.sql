WITH sited AS (
    SELECT *, dense_rank() OVER (ORDER BY position_km) AS site FROM cameras
),
placed AS (
    SELECT DISTINCT car_plate, passed_at, position_km, site
    FROM passages JOIN sited USING (camera_id)
    WHERE car_plate IS NOT NULL AND passed_at IS NOT NULL
),
steps AS (
    SELECT
        *,
        lag(position_km) OVER route AS from_km,
        lag(site) OVER route AS from_site,
        lead(site) OVER route AS to_site,
        (epoch_us(passed_at) - lag(epoch_us(passed_at)) OVER route) / 1e6 AS seconds
    FROM placed
    WINDOW route AS (PARTITION BY car_plate ORDER BY passed_at, position_km)
),
drives AS (
    SELECT *, lead(arrives) OVER (PARTITION BY car_plate ORDER BY passed_at, position_km) AS leaves
    FROM (
        SELECT *, (position_km - from_km) * 3600 / nullif(seconds, 0) BETWEEN 20 AND 300 AS arrives
        FROM steps
    )
)
SELECT
    c.camera_id,
    c.position_km,
    count(*) FILTER (d.site = c.site AND to_site = c.site + 1 AND leaves) AS n_seen,
    count(*) FILTER (d.site = c.site + 1) AS n_missed,
    n_missed / nullif(n_missed + n_seen, 0) AS miss_rate
FROM sited c
LEFT JOIN (SELECT * FROM drives WHERE arrives) d ON d.from_site = c.site - 1
GROUP BY c.camera_id, c.position_km
