-- Reference result of dead_letter_summary: Dead letter summary.
WITH entries AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filename) AS rn FROM dead_letters) WHERE rn = 1
),
msgs AS (
    SELECT source_id, filename, failed_at,
           unnest(CASE WHEN error IS NULL THEN [NULL] ELSE list_distinct(string_split(error, '; ')) END) AS message
    FROM entries
)
SELECT source_id, message, CAST(count(*) AS BIGINT) AS entries,
       min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at
FROM msgs GROUP BY source_id, message
