-- Reference result of monitor_model: Monitor model.
WITH s AS (SELECT DISTINCT * FROM scored_records)
SELECT model_version, CAST(count(*) AS BIGINT) AS n, avg(prediction) AS mean_prediction,
       stddev_pop(prediction) AS std_prediction, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       CAST(count(actual) AS BIGINT) AS n_actual,
       avg(abs(prediction - actual)) AS mae, avg((prediction - actual) * (prediction - actual)) AS mse,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum((prediction - actual) * (prediction - actual)) / (var_pop(actual) * count(actual)) END AS r2
FROM s GROUP BY model_version
