-- Reference result of dedup_bronze: Dedup bronze.
SELECT source_id, record_hash, any_value(data) AS data, max(ingested_at) AS ingested_at,
       arg_max(metadata, ingested_at) AS metadata, CAST(count(*) AS BIGINT) AS copies
FROM (SELECT *, md5(data) AS record_hash FROM raw_records)
GROUP BY source_id, record_hash
