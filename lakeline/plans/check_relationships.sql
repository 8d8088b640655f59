-- Reference result of check_relationships: Check relationships.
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
)
SELECT 'stg_daily_metrics.source_id' AS child, 'dim_sources.source_id' AS parent,
       CAST(count(*) AS BIGINT) AS orphans, CAST(count(DISTINCT source_id) AS BIGINT) AS orphan_keys, count(*) = 0 AS passed
FROM stg_daily_metrics WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM dim_sources)
UNION ALL
SELECT 'stg_daily_metrics.date_key', 'dim_time.date_key', count(*), count(DISTINCT date_key), count(*) = 0
FROM stg_daily_metrics WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_time)
UNION ALL
SELECT 'fct_daily_aggregates.source_id', 'dim_sources.source_id', count(*), count(DISTINCT source_id), count(*) = 0
FROM fct_daily_aggregates WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM dim_sources)
