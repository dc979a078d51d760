SELECT * REPLACE (
    try_cast(rtrim(registration_date, 'Z') AS TIMESTAMP)::TIMESTAMPTZ AS registration_date
)
FROM vehicle_registrations r
WHERE car_plate IS NOT NULL
    AND regexp_full_match(
        r.registration_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?'
    )
    AND try_cast(rtrim(r.registration_date, 'Z') AS TIMESTAMP) IS NOT NULL
