-- Reference result of ingest_run: Ingest run.
WITH current_sources AS (
    SELECT source_id, source_type, config, schema_name, registrations, first_registered, registered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY registered_at DESC, config DESC) AS rn,
                 count(*) OVER (PARTITION BY source_id) AS registrations,
                 min(registered_at) OVER (PARTITION BY source_id) AS first_registered
          FROM source_registry)
    WHERE rn = 1
),
new_rows AS (
    SELECT r.source_id, len(CASE WHEN NOT coalesce(json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT', false) THEN ['$'] WHEN c.schema_name = 'event_v1' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.source_name') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.source_name') = 'VARCHAR') THEN 'source_name' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.updated_at') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.updated_at') = 'VARCHAR') THEN 'updated_at' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') IS NOT NULL) AND NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.status') IS NOT NULL) AND NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) WHEN c.schema_name = 'order_v1' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') IS NOT NULL) OR NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.status') IS NOT NULL) OR NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) WHEN c.schema_name = 'metric_v2' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.created_at') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.created_at') = 'VARCHAR') THEN 'created_at' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') IS NOT NULL) AND NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.status') IS NOT NULL) AND NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(r.data) THEN r.data END) = 'OBJECT' THEN r.data END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) ELSE CAST([] AS VARCHAR[]) END) = 0 AS ok
    FROM raw_records r JOIN current_sources c ON c.source_id = r.source_id
    LEFT JOIN watermarks w ON w.source_id = r.source_id
    WHERE c.source_type IN ('rest_api', 'sql_database', 's3', 'kafka')
      AND (w.last_processed IS NULL OR r.ingested_at > w.last_processed)
),
per_source AS (
    SELECT c.source_id,
           CAST(count(n.ok) FILTER (WHERE n.ok) AS BIGINT) AS records_read,
           CAST(count(n.ok) FILTER (WHERE NOT n.ok) AS BIGINT) AS errors,
           CASE WHEN c.source_type IN ('rest_api', 'sql_database', 's3', 'kafka') THEN 'ok' ELSE 'failed' END AS status
    FROM current_sources c LEFT JOIN new_rows n ON n.source_id = c.source_id
    GROUP BY c.source_id, c.source_type
)
SELECT * FROM per_source
