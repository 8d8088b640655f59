-- Reference result of incremental_files: Incremental files.
WITH current_sources AS (
    SELECT source_id, source_type, config, schema_name, registrations, first_registered, registered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY registered_at DESC, config DESC) AS rn,
                 count(*) OVER (PARTITION BY source_id) AS registrations,
                 min(registered_at) OVER (PARTITION BY source_id) AS first_registered
          FROM source_registry)
    WHERE rn = 1
),
fs AS (
    SELECT source_id, json_extract_string(config, '$.bucket') AS bucket,
           coalesce(json_extract_string(config, '$.prefix'), '') AS prefix,
           coalesce(json_extract_string(config, '$.format'), 'json') AS format
    FROM current_sources WHERE source_type = 's3'
),
matched AS (
    SELECT fs.source_id, o.path, o.modified_at, o.size
    FROM object_files o JOIN fs ON starts_with(o.path, 's3://' || fs.bucket || '/' || fs.prefix)
                                AND ends_with(o.path, '.' || fs.format)
)
SELECT m.source_id, m.path, m.modified_at FROM matched m LEFT JOIN watermarks w ON w.source_id = m.source_id
WHERE w.last_processed IS NULL OR m.modified_at > w.last_processed
