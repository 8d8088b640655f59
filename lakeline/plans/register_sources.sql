-- Reference result of register_sources: Register sources.
WITH current_sources AS (
    SELECT source_id, source_type, config, schema_name, registrations, first_registered, registered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY registered_at DESC, config DESC) AS rn,
                 count(*) OVER (PARTITION BY source_id) AS registrations,
                 min(registered_at) OVER (PARTITION BY source_id) AS first_registered
          FROM source_registry)
    WHERE rn = 1
)
SELECT * FROM current_sources
