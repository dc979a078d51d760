-- uses: stored_entries
SELECT
    car_plate,
    count(*) FILTER (violation_date < DATE '2023-12-12') AS n_prior,
    bool_or(violation_date BETWEEN DATE '2023-12-12' AND DATE '2024-03-10') AS reoffended
FROM stored_entries
GROUP BY car_plate
HAVING n_prior > 0
