-- Reference result of batch_metrics: Batch metrics.
WITH lat AS (
    SELECT CAST(ingested_at AS DATE) AS date_key, source_id, 1 AS r, 0 AS e,
           (epoch_us(ingested_at) - epoch_us(TRY_CAST(CASE WHEN json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT' THEN json_extract_string(data, '$.updated_at') END AS TIMESTAMP))) / 1000.0 AS latency
    FROM raw_records
    UNION ALL
    SELECT CAST(failed_at AS DATE), source_id, 0, 1, NULL
    FROM (SELECT *, row_number() OVER (PARTITION BY filename) AS rn FROM dead_letters) WHERE rn = 1
)
SELECT date_key, source_id, CAST(sum(r) AS BIGINT) AS record_count, CAST(sum(e) AS BIGINT) AS error_count,
       CAST(floor(quantile_cont(latency, 0.5)) AS BIGINT) AS latency_p50_ms,
       CAST(floor(quantile_cont(latency, 0.99)) AS BIGINT) AS latency_p99_ms
FROM lat GROUP BY date_key, source_id
