-- Reference result of dlq_read: Dlq read.
SELECT filename, source_id, error, failed_at, original_data
FROM (SELECT *, row_number() OVER (PARTITION BY filename) AS rn FROM dead_letters) WHERE rn = 1
ORDER BY filename LIMIT 100
