-- Newest bronze record per source with its payload hash.
WITH stg_sources AS (
    SELECT source_id, data, ingested_at, metadata, md5(data) AS record_hash
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id
                                       ORDER BY ingested_at DESC, md5(data) ASC) AS rn
          FROM raw_records)
    WHERE rn = 1
)
SELECT source_id, data, ingested_at, metadata, record_hash FROM stg_sources
