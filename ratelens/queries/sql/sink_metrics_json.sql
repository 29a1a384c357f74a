-- uses: r2_delta
SELECT doc_id, max(n_cities) AS n_cities,
       list(struct_pack(spec, model, r2, mae, n_train, n_test) ORDER BY position) AS results,
       (SELECT coalesce(list(struct_pack(model, enriched, structural, delta) ORDER BY model), [])
        FROM r2_delta WHERE r2_delta.doc_id = scores.doc_id) AS delta_r2
FROM read_metric_docs AS scores
GROUP BY doc_id
HAVING count(n_cities) + count(spec) > 0
