-- Reference result of build_features: Build features.
WITH stg_sources AS (
    SELECT source_id, data, ingested_at, metadata, md5(data) AS record_hash
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id
                                       ORDER BY ingested_at DESC, md5(data) ASC) AS rn
          FROM raw_records)
    WHERE rn = 1
),
dim_sources_clean AS (
    SELECT md5(source_id) AS source_key, source_id,
           CASE WHEN json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT' THEN json_extract_string(data, '$.source_name') END AS source_name,
           CASE WHEN json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT' THEN json_extract_string(data, '$.source_type') END AS source_type,
           CASE WHEN json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT' THEN TRY_CAST(json_extract_string(data, '$.created_at') AS TIMESTAMP) END AS created_at,
           ingested_at AS cleaned_at
    FROM stg_sources WHERE record_hash IS NOT NULL
),
dim_sources AS (
    SELECT source_key, source_id, source_name, source_type, created_at FROM dim_sources_clean
),
stg_daily_metrics AS (
    SELECT date_key, source_id,
           CAST(sum(record_count) AS BIGINT) AS total_records,
           CAST(sum(error_count) AS BIGINT) AS total_errors,
           avg(latency_p50_ms) AS avg_latency_p50, avg(latency_p99_ms) AS avg_latency_p99,
           CAST(count(DISTINCT date_key) AS BIGINT) AS day_count
    FROM metric_batches GROUP BY date_key, source_id
),
dim_time AS (
    SELECT CAST(DATE '2024-01-01' + CAST(i AS INTEGER) AS DATE) AS date_key FROM range(1825) t(i)
),
fct_daily_aggregates AS (
    SELECT d.date_key, s.source_key, s.source_id,
           CAST(coalesce(m.total_records, 0) AS BIGINT) AS record_count,
           CAST(coalesce(m.total_errors, 0) AS BIGINT) AS error_count,
           CAST(coalesce(m.avg_latency_p50, 0) AS DOUBLE) AS latency_p50_ms,
           CAST(coalesce(m.avg_latency_p99, 0) AS DOUBLE) AS latency_p99_ms
    FROM dim_time d CROSS JOIN dim_sources s
    LEFT JOIN stg_daily_metrics m ON m.date_key = d.date_key AND m.source_id = s.source_id
),
features AS (
    SELECT date_key, source_id, record_count,
           CAST(isodow(date_key) - 1 AS INTEGER) AS day_of_week,
           CAST(CASE WHEN isodow(date_key) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
           CAST(month(date_key) AS INTEGER) AS month,
           CAST(dayofmonth(date_key) AS INTEGER) AS day_of_month,
           CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
           avg(record_count) OVER w7 AS record_count_rolling_7d_mean,
           avg(record_count) OVER w14 AS record_count_rolling_14d_mean,
           avg(record_count) OVER w30 AS record_count_rolling_30d_mean,
           CASE WHEN sum(record_count) OVER w7 > 0 THEN sum(error_count) OVER w7 * 100.0 / sum(record_count) OVER w7 ELSE 0.0 END AS error_rate_rolling_7d,
           CASE WHEN sum(record_count) OVER w14 > 0 THEN sum(error_count) OVER w14 * 100.0 / sum(record_count) OVER w14 ELSE 0.0 END AS error_rate_rolling_14d,
           CASE WHEN sum(record_count) OVER w30 > 0 THEN sum(error_count) OVER w30 * 100.0 / sum(record_count) OVER w30 ELSE 0.0 END AS error_rate_rolling_30d,
           lag(record_count, 1) OVER w AS record_count_lag_1,
           lag(record_count, 7) OVER w AS record_count_lag_7,
           lag(record_count, 30) OVER w AS record_count_lag_30
    FROM fct_daily_aggregates
    WINDOW w AS (PARTITION BY source_id ORDER BY date_key),
           w7 AS (PARTITION BY source_id ORDER BY date_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY source_id ORDER BY date_key ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY source_id ORDER BY date_key ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT * FROM features
