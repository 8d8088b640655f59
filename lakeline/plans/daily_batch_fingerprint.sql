-- Reference result of daily_batch_fingerprint: Daily batch fingerprint.
SELECT date_key, source_id, CAST(count(*) AS BIGINT) AS deliveries,
       md5(string_agg(line, chr(10) ORDER BY line)) AS fingerprint
FROM (SELECT date_key, source_id,
             coalesce(CAST(record_count AS VARCHAR), '') || '|' || coalesce(CAST(error_count AS VARCHAR), '') || '|' ||
             coalesce(CAST(latency_p50_ms AS VARCHAR), '') || '|' || coalesce(CAST(latency_p99_ms AS VARCHAR), '') || '|' ||
             coalesce(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f'), '') AS line
      FROM metric_batches WHERE date_key IS NOT NULL)
GROUP BY date_key, source_id
