-- uses: regression_metrics
SELECT p.*, y_true - y_pred AS residual
FROM holdout_predictions p JOIN regression_metrics USING (run_id, model)
WHERE is_best AND isfinite(y_true) AND isfinite(y_pred)
