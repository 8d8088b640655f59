-- Reference result of read_source: Read source.
WITH current_sources AS (
    SELECT source_id, source_type, config, schema_name, registrations, first_registered, registered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY registered_at DESC, config DESC) AS rn,
                 count(*) OVER (PARTITION BY source_id) AS registrations,
                 min(registered_at) OVER (PARTITION BY source_id) AS first_registered
          FROM source_registry)
    WHERE rn = 1
)
SELECT source_id, source_type,
       CASE source_type WHEN 'rest_api' THEN 'rest' WHEN 'sql_database' THEN 'jdbc'
                        WHEN 's3' THEN 'files' WHEN 'kafka' THEN 'stream' END AS reader,
       source_type IN ('rest_api', 'sql_database', 's3', 'kafka') AS supported,
       CASE WHEN source_type = 's3' THEN coalesce(json_extract_string(config, '$.format'), 'json') END AS format
FROM current_sources
