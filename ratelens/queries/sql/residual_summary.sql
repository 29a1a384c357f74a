-- uses: best_model_residuals
SELECT run_id, model, count(*) AS n, sqrt(avg(residual ^ 2)) AS rmse,
       avg((abs(residual) > 0.05)::INT) AS share_large
FROM best_model_residuals
GROUP BY run_id, model
