-- Reference result of late_rows_behind_cursor: Late rows behind cursor.
SELECT r.source_id, CAST(count(*) AS BIGINT) AS late_rows, min(r.ingested_at) AS oldest, max(r.ingested_at) AS newest,
       CAST(floor(epoch(any_value(w.last_processed) - max(r.ingested_at)) / 3600) AS BIGINT) AS lag_hours
FROM raw_records r JOIN watermarks w ON w.source_id = r.source_id
WHERE r.ingested_at <= w.last_processed
GROUP BY r.source_id
