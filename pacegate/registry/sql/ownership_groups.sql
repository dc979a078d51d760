-- uses: stored_entries
WITH RECURSIVE links AS (
    SELECT DISTINCT a.car_plate, b.car_plate AS other
    FROM vehicle_registrations a JOIN vehicle_registrations b USING (owner_name, owner_addr)
    WHERE owner_name <> '' AND owner_addr <> '' AND a.car_plate <> b.car_plate
),
reached AS (
    SELECT car_plate, car_plate AS other FROM vehicle_registrations WHERE car_plate IS NOT NULL
    UNION
    SELECT reached.car_plate, links.other FROM reached JOIN links ON links.car_plate = reached.other
),
plates AS (
    SELECT
        car_plate,
        min(other) AS group_plate,
        count(*) AS group_size,
        (SELECT count(*) FROM stored_entries e WHERE e.car_plate = r.car_plate) AS n_violations
    FROM reached r
    GROUP BY car_plate
)
SELECT *, (sum(n_violations) OVER (PARTITION BY group_plate))::BIGINT AS group_violations
FROM plates
