SELECT
    doc_id, car_plate, violation_date,
    coalesce(len([entry FOR entry IN violations IF entry IS NOT NULL]), 0) AS n_violations
FROM violation_docs
WHERE violation_date > DATE '2019-03-13'
