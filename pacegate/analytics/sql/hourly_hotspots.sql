-- uses: camera_hours
SELECT * EXCLUDE (position_km) FROM camera_hours WHERE n_violations > 5
