-- Reference result of build_gold: Build gold.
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
dim_customers_scd2_versions AS (
    SELECT DISTINCT customer_id, name, email, address, effective_date FROM stg_customers WHERE effective_date IS NOT NULL
),
dim_customers_scd2 AS (
SELECT md5(CAST(customer_id AS VARCHAR) || '-' || md5(concat_ws('', CAST(name AS VARCHAR), CAST(email AS VARCHAR), CAST(address AS VARCHAR)))) AS customer_key, customer_id, name, email, address, effective_date,
       coalesce(lead(effective_date) OVER w, DATE '9999-12-31') AS expiry_date,
       lead(effective_date) OVER w IS NULL AS is_current
FROM dim_customers_scd2_versions
WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date ASC, name ASC NULLS FIRST, email ASC NULLS FIRST, address ASC NULLS FIRST)
),
dim_products_scd2_versions AS (
    SELECT DISTINCT product_id, name, category, price, effective_date FROM stg_products WHERE effective_date IS NOT NULL
),
dim_products_scd2 AS (
SELECT md5(CAST(product_id AS VARCHAR) || '-' || md5(concat_ws('', CAST(name AS VARCHAR), CAST(category AS VARCHAR), CAST(CAST(price AS DECIMAL(18,2)) AS VARCHAR)))) AS product_key, product_id, name, category, price, effective_date,
       coalesce(lead(effective_date) OVER w, DATE '9999-12-31') AS expiry_date,
       lead(effective_date) OVER w IS NULL AS is_current
FROM dim_products_scd2_versions
WINDOW w AS (PARTITION BY product_id ORDER BY effective_date ASC, name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST)
)
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
SELECT 'fct_daily_aggregates' AS table_name, 'date_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS failures FROM fct_daily_aggregates
UNION ALL
SELECT 'fct_daily_aggregates' AS table_name, 'source_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE source_id IS NULL) AS BIGINT) AS failures FROM fct_daily_aggregates
UNION ALL
SELECT 'fct_daily_aggregates' AS table_name, 'record_count' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE record_count IS NULL) AS BIGINT) AS failures FROM fct_daily_aggregates
UNION ALL
SELECT 'fct_daily_aggregates' AS table_name, 'error_count' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE error_count IS NULL) AS BIGINT) AS failures FROM fct_daily_aggregates
UNION ALL
SELECT 'fct_daily_aggregates' AS table_name, 'record_count' AS column_name, 'non_negative' AS check_name, CAST(count(*) FILTER (WHERE record_count < 0) AS BIGINT) AS failures FROM fct_daily_aggregates
UNION ALL
SELECT 'fct_daily_aggregates' AS table_name, 'error_count' AS column_name, 'non_negative' AS check_name, CAST(count(*) FILTER (WHERE error_count < 0) AS BIGINT) AS failures FROM fct_daily_aggregates
UNION ALL
SELECT 'dim_sources' AS table_name, 'source_key' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_sources WHERE source_key IS NOT NULL GROUP BY source_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_sources' AS table_name, 'source_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE source_key IS NULL) AS BIGINT) AS failures FROM dim_sources
UNION ALL
SELECT 'dim_sources' AS table_name, 'source_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_sources WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_sources' AS table_name, 'source_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE source_id IS NULL) AS BIGINT) AS failures FROM dim_sources
UNION ALL
SELECT 'dim_time' AS table_name, 'date_key' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_time WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_time' AS table_name, 'date_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS failures FROM dim_time
UNION ALL
SELECT 'dim_customers_scd2' AS table_name, 'customer_key' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_customers_scd2 WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_customers_scd2' AS table_name, 'customer_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS failures FROM dim_customers_scd2
UNION ALL
SELECT 'dim_customers_scd2' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM dim_customers_scd2
UNION ALL
SELECT 'dim_products_scd2' AS table_name, 'product_key' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_products_scd2 WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_products_scd2' AS table_name, 'product_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS failures FROM dim_products_scd2
UNION ALL
SELECT 'dim_products_scd2' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM dim_products_scd2
)
