-- uses: read_metric_docs, top_features
SELECT 'score' AS kind, spec, doc_id, position, model, r2, mae, n_train, n_test
FROM read_metric_docs WHERE spec IN ('structural', 'enriched')
UNION ALL BY NAME
SELECT 'importance' AS kind, spec, study_id, rank AS position, feature, importance
FROM top_features WHERE spec IN ('structural', 'enriched')
