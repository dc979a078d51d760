-- uses: matched_readings
SELECT * EXCLUDE (has_fast_reading, is_punctual), distance_speed > speed_limit AS is_violation
FROM matched_readings
