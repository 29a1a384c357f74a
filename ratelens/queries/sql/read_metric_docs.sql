WITH docs AS (
    SELECT doc_id, if(json_valid(body), body, NULL) AS doc,
           json_extract(doc, '$.results[*]') AS results
    FROM metric_docs
), elements AS (
    SELECT doc_id, doc, unnest(results) AS result, generate_subscripts(results, 1)::INT AS position
    FROM docs
)
SELECT doc_id, position, result ->> 'spec' AS spec, result ->> 'model' AS model,
       (result ->> 'r2')::DOUBLE AS r2, (result ->> 'mae')::DOUBLE AS mae,
       (result ->> 'mean_target')::DOUBLE AS mean_target,
       (result ->> 'std_target')::DOUBLE AS std_target,
       (result ->> 'n_train')::BIGINT AS n_train, (result ->> 'n_test')::BIGINT AS n_test,
       (doc ->> 'n_cities')::BIGINT AS n_cities
FROM elements
