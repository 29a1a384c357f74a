-- uses: model_scores
SELECT * EXCLUDE first_id,
       row_number() OVER (PARTITION BY run_id ORDER BY r2 DESC NULLS LAST, first_id) = 1 AS is_best
FROM model_scores
