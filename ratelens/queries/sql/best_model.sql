-- uses: regression_metrics
SELECT run_id, model, r2 FROM regression_metrics WHERE is_best
