-- Published columns of the source dimension.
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
)
SELECT * FROM dim_sources
