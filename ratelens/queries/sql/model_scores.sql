-- The scores of each archived run's models, with the id of the first prediction that counts.
SELECT run_id, model, count(*) AS n,
       CASE WHEN n = 1 THEN NULL
            WHEN count(DISTINCT y_true) = 1 THEN bool_and(y_pred = y_true)::DOUBLE
            ELSE 1 - sum((y_true - y_pred) ^ 2) / sum((y_true - mean) ^ 2) END AS r2,
       avg(abs(y_true - y_pred)) AS mae, avg(y_true) AS mean_target,
       stddev_samp(y_true) AS std_target,
       min(prediction_id) AS first_id
FROM (
    SELECT *, avg(y_true) OVER (PARTITION BY run_id, model) AS mean
    FROM holdout_predictions
    WHERE isfinite(y_true) AND isfinite(y_pred)
)
GROUP BY run_id, model
