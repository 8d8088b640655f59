-- Summed batch metrics per day and source.
WITH stg_daily_metrics AS (
    SELECT date_key, source_id,
           CAST(sum(record_count) AS BIGINT) AS total_records,
           CAST(sum(error_count) AS BIGINT) AS total_errors,
           avg(latency_p50_ms) AS avg_latency_p50, avg(latency_p99_ms) AS avg_latency_p99,
           CAST(count(DISTINCT date_key) AS BIGINT) AS day_count
    FROM metric_batches GROUP BY date_key, source_id
)
SELECT * FROM stg_daily_metrics
