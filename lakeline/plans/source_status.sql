-- Reference result of source_status: Source status.
WITH current_sources AS (
    SELECT source_id, source_type, config, schema_name, registrations, first_registered, registered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY registered_at DESC, config DESC) AS rn,
                 count(*) OVER (PARTITION BY source_id) AS registrations,
                 min(registered_at) OVER (PARTITION BY source_id) AS first_registered
          FROM source_registry)
    WHERE rn = 1
),
m AS (SELECT source_id, max(ingested_at) AS last_ingested, sum(record_count) AS r, sum(error_count) AS e
      FROM metric_batches GROUP BY source_id)
SELECT c.source_id, c.source_type, m.last_ingested, CAST(coalesce(m.r, 0) AS BIGINT) AS record_count,
       CASE WHEN coalesce(m.r, 0) <> 0 THEN m.e * 100.0 / m.r END AS error_rate,
       CASE WHEN m.r IS NULL OR m.r = 0 THEN 'no_data'
            WHEN m.e * 100.0 / m.r < 1 THEN 'healthy' ELSE 'unhealthy' END AS status
FROM current_sources c LEFT JOIN m ON m.source_id = c.source_id
