-- Reference result of duplicate_rate: Duplicate rate.
WITH h AS (SELECT source_id, md5(data) AS record_hash, count(*) AS copies FROM raw_records GROUP BY 1, 2)
SELECT source_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_payloads,
       (sum(copies) - count(*)) * 100.0 / sum(copies) AS duplicate_pct
FROM h GROUP BY source_id
