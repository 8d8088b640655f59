-- Reference result of latest_metric_batch: Latest metric batch.
SELECT date_key, source_id, record_count, error_count, latency_p50_ms, latency_p99_ms, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY date_key, source_id
                                   ORDER BY ingested_at DESC, record_count DESC, error_count DESC,
                                            latency_p50_ms DESC NULLS LAST, latency_p99_ms DESC NULLS LAST) AS rn
      FROM metric_batches WHERE date_key IS NOT NULL)
WHERE rn = 1
