-- Reference result of build_silver: Build silver.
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
stg_daily_metrics AS (
    SELECT date_key, source_id,
           CAST(sum(record_count) AS BIGINT) AS total_records,
           CAST(sum(error_count) AS BIGINT) AS total_errors,
           avg(latency_p50_ms) AS avg_latency_p50, avg(latency_p99_ms) AS avg_latency_p99,
           CAST(count(DISTINCT date_key) AS BIGINT) AS day_count
    FROM metric_batches GROUP BY date_key, source_id
)
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
SELECT 'stg_sources' AS table_name, 'source_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM stg_sources WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_sources' AS table_name, 'record_hash' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM stg_sources WHERE record_hash IS NOT NULL GROUP BY record_hash HAVING count(*) > 1)
UNION ALL
SELECT 'stg_sources' AS table_name, 'source_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE source_id IS NULL) AS BIGINT) AS failures FROM stg_sources
UNION ALL
SELECT 'stg_sources' AS table_name, 'ingested_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) AS failures FROM stg_sources
UNION ALL
SELECT 'stg_daily_metrics' AS table_name, 'date_key,source_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM stg_daily_metrics WHERE date_key IS NOT NULL AND source_id IS NOT NULL GROUP BY date_key, source_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_daily_metrics' AS table_name, 'date_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS failures FROM stg_daily_metrics
UNION ALL
SELECT 'stg_daily_metrics' AS table_name, 'source_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE source_id IS NULL) AS BIGINT) AS failures FROM stg_daily_metrics
UNION ALL
SELECT 'dim_sources_clean' AS table_name, 'source_key' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_sources_clean WHERE source_key IS NOT NULL GROUP BY source_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_sources_clean' AS table_name, 'source_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_sources_clean WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_sources_clean' AS table_name, 'source_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE source_key IS NULL) AS BIGINT) AS failures FROM dim_sources_clean
UNION ALL
SELECT 'dim_sources_clean' AS table_name, 'source_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE source_id IS NULL) AS BIGINT) AS failures FROM dim_sources_clean
)
