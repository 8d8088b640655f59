-- Reference result of replay_dead_letters: Replay dead letters.
WITH current_sources AS (
    SELECT source_id, source_type, config, schema_name, registrations, first_registered, registered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY registered_at DESC, config DESC) AS rn,
                 count(*) OVER (PARTITION BY source_id) AS registrations,
                 min(registered_at) OVER (PARTITION BY source_id) AS first_registered
          FROM source_registry)
    WHERE rn = 1
),
entries AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filename) AS rn FROM dead_letters) WHERE rn = 1),
checked AS (
    SELECT e.filename, e.source_id, CASE WHEN NOT coalesce(json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT', false) THEN ['$'] WHEN c.schema_name = 'event_v1' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.source_name') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.source_name') = 'VARCHAR') THEN 'source_name' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.updated_at') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.updated_at') = 'VARCHAR') THEN 'updated_at' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') IS NOT NULL) AND NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.status') IS NOT NULL) AND NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) WHEN c.schema_name = 'order_v1' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') IS NOT NULL) OR NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.status') IS NOT NULL) OR NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) WHEN c.schema_name = 'metric_v2' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.created_at') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.created_at') = 'VARCHAR') THEN 'created_at' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') IS NOT NULL) AND NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.status') IS NOT NULL) AND NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(e.original_data) THEN e.original_data END) = 'OBJECT' THEN e.original_data END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) ELSE CAST([] AS VARCHAR[]) END AS keys
    FROM entries e LEFT JOIN current_sources c ON c.source_id = e.source_id
)
SELECT filename, source_id, len(keys) = 0 AS replayed, keys AS failed_keys FROM checked
