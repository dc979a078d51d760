-- uses: valid_registrations
SELECT
    (SELECT count(*) FROM vehicle_registrations) AS n_rows,
    (SELECT count(*) FROM vehicle_registrations) - count(*) AS n_rejected,
    count(*) FILTER (latest IS NULL) AS n_inserted,
    count(*) FILTER (registration_date > latest) AS n_updated,
    count(*) FILTER (registration_date <= latest) AS n_ignored
FROM (
    SELECT registration_date, max(registration_date) OVER earlier AS latest
    FROM valid_registrations
    WINDOW earlier AS (
        PARTITION BY car_plate ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
