-- uses: read_metric_docs
SELECT doc_id, position, model, r2, mae, mean_target, std_target FROM read_metric_docs
WHERE spec IS NULL
