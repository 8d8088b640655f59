-- Reference result of stream_ingest: Stream ingest.
WITH m AS (
    SELECT try(decode(value)) AS text, topic, "timestamp" AS ts, "partition" AS part, "offset" AS off
    FROM kafka_messages
)
SELECT text AS data, topic AS source_id, ts AS ingested_at, part AS "partition", off AS "offset"
FROM m
WHERE text IS NOT NULL AND len(CASE WHEN NOT coalesce(json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT', false) THEN ['$'] WHEN 'event_v1' = 'event_v1' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.source_name') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.source_name') = 'VARCHAR') THEN 'source_name' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.updated_at') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.updated_at') = 'VARCHAR') THEN 'updated_at' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') IS NOT NULL) AND NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.status') IS NOT NULL) AND NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) WHEN 'event_v1' = 'order_v1' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') IS NOT NULL) OR NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.status') IS NOT NULL) OR NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) WHEN 'event_v1' = 'metric_v2' THEN list_sort(list_distinct(list_filter([CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') IN ('UBIGINT','BIGINT') OR (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') = 'DOUBLE' AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') AS DOUBLE) = floor(CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.id') AS DOUBLE)))) THEN 'id' END, CASE WHEN NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.created_at') IS NOT NULL) OR NOT (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.created_at') = 'VARCHAR') THEN 'created_at' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') IS NOT NULL) AND NOT ((json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.amount') AS DOUBLE) >= 0) THEN 'amount' END, CASE WHEN (json_type(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.status') IS NOT NULL) AND NOT coalesce(json_extract(CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END, '$.status')::VARCHAR IN ('"new"', '"active"', '"closed"'), false) THEN 'status' END], lambda x: x IS NOT NULL))) ELSE CAST([] AS VARCHAR[]) END) = 0
