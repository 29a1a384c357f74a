-- uses: model_scores
SELECT run_id, first(model ORDER BY r2 DESC NULLS LAST, first_id) AS best_model,
       list(struct_pack(model, r2, mae, mean_target, std_target) ORDER BY first_id) AS results
FROM model_scores
GROUP BY run_id
