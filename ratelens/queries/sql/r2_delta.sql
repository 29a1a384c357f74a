-- uses: read_metric_docs
SELECT doc_id, model, max(r2) FILTER (spec = 'structural') AS structural,
       max(r2) FILTER (spec = 'enriched') AS enriched, enriched - structural AS delta
FROM read_metric_docs
WHERE model IS NOT NULL AND spec IN ('structural', 'enriched')
GROUP BY doc_id, model
