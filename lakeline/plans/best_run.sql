-- Reference result of best_run: Best run.
SELECT run_id, model_type, test_r2, artifact_path FROM model_runs
WHERE experiment = 'pipeline_forecasting'
ORDER BY CASE WHEN test_r2 IS NULL OR isnan(test_r2) THEN 1 ELSE 0 END, test_r2 DESC, run_id
LIMIT 1
