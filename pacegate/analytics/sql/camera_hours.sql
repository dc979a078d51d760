-- uses: located_entries
SELECT
    camera_id, hour_start,
    count(*) AS n_violations,
    count(DISTINCT car_plate) AS n_vehicles,
    latitude, longitude, position_km
FROM located_entries
WHERE hour_start IS NOT NULL
GROUP BY ALL
