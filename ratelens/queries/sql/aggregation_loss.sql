-- uses: clean_filings
WITH means AS (
    SELECT *, avg(approval_rate) OVER () AS overall,
           avg(approval_rate) OVER (PARTITION BY state) AS of_state,
           avg(approval_rate) OVER (PARTITION BY state, city) AS of_city,
           avg(approval_rate) OVER (PARTITION BY state, city, employer) AS of_employer
    FROM clean_filings
), layers(layer, n_groups, sum_squares) AS (
    SELECT 'state', count(DISTINCT state), sum((of_state - overall) ^ 2) FROM means
    UNION ALL
    SELECT 'city', count(DISTINCT (state, city)), sum((of_city - of_state) ^ 2) FROM means
    UNION ALL
    SELECT 'employer', count(DISTINCT (state, city, employer)), sum((of_employer - of_city) ^ 2)
    FROM means
    UNION ALL
    SELECT 'filing', count(*), sum((approval_rate - of_employer) ^ 2) FROM means
)
SELECT *, CASE WHEN (SELECT count(DISTINCT approval_rate) FROM means) > 1
               THEN sum_squares / sum(sum_squares) OVER () END AS share
FROM layers
WHERE n_groups > 0
