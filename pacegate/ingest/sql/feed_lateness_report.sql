SELECT
    producer_id,
    count(*) AS n_rows,
    count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay > 86400) AS n_late,
    count(*) FILTER (passed_at < front) AS n_out_of_order,
    count(*) FILTER (passed_at < front - INTERVAL 24 HOURS) AS n_far_behind,
    max(delay) AS max_delay,
    quantile_cont(delay, 0.5) AS p50_delay,
    quantile_cont(delay, 0.99) AS p99_delay
FROM (
    SELECT
        producer_id, passed_at,
        (epoch_us(sent_at) - epoch_us(passed_at)) / 1e6 AS delay,
        max(passed_at) OVER earlier_batches AS front
    FROM passages
    WHERE passed_at IS NOT NULL AND sent_at IS NOT NULL
    WINDOW earlier_batches AS (
        PARTITION BY producer_id ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY producer_id
