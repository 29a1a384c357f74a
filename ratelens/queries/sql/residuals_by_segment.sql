-- uses: best_model_residuals
SELECT run_id, name AS "grouping", level, count(*) AS n, avg(residual) AS mean_residual,
       sqrt(avg(residual ^ 2)) AS rmse, avg((abs(residual) > 0.05)::INT) AS share_large,
       sum(residual ^ 2) / nullif(sum(sum(residual ^ 2)) OVER (PARTITION BY run_id, name),
           0) AS error_share
FROM best_model_residuals UNPIVOT INCLUDE NULLS (level FOR name IN (state, naics_code, size_bucket))
GROUP BY run_id, name, level
