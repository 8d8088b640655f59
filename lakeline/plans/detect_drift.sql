-- Reference result of detect_drift: Detect drift.
WITH s AS (SELECT DISTINCT * FROM scored_records),
p AS (
    SELECT source_id,
           avg(prediction) FILTER (WHERE year(date_key) = 2024) AS b_mean,
           stddev_pop(prediction) FILTER (WHERE year(date_key) = 2024) AS b_std,
           avg(prediction) FILTER (WHERE year(date_key) = 2028) AS c_mean,
           stddev_pop(prediction) FILTER (WHERE year(date_key) = 2028) AS c_std
    FROM s GROUP BY source_id
),
m AS (
    SELECT source_id, 'mean' AS metric, b_mean AS baseline, c_mean AS current FROM p
    UNION ALL SELECT source_id, 'std', b_std, c_std FROM p
)
SELECT source_id, metric, baseline, current, abs(current - baseline) / baseline AS change
FROM m WHERE baseline IS NOT NULL AND current IS NOT NULL AND baseline <> 0
  AND abs(current - baseline) / baseline > 0.1
