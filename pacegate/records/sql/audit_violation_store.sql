-- uses: located_entries, distinct_stored_violations
SELECT
    'repeated_record' AS check_name,
    count(*) - count(DISTINCT (car_plate, violation_date)) AS n_failed
FROM violation_docs
UNION ALL
SELECT 'empty_record', count(*) FROM violation_docs ANTI JOIN stored_entries USING (doc_id)
UNION ALL
SELECT 'repeated_id', count(violation_id) - count(DISTINCT violation_id) FROM stored_entries
UNION ALL
SELECT 'repeated_violation', coalesce(sum(copies - 1), 0)::BIGINT FROM distinct_stored_violations
UNION ALL
SELECT 'bad_type', count(*) FROM stored_entries
WHERE violation_type IS NULL OR violation_type NOT IN ('instantaneous', 'average')
UNION ALL
SELECT 'wrong_date', count(*) FROM stored_entries
WHERE timestamp_start::DATE IS DISTINCT FROM violation_date
    AND timestamp_end::DATE IS DISTINCT FROM violation_date
UNION ALL
SELECT 'unknown_camera', count(*)
FROM stored_entries ANTI JOIN located_entries USING (doc_id, entry_no)
UNION ALL
SELECT 'not_above_limit', count(*) FROM located_entries WHERE measured_speed <= speed_limit
