-- uses: standardized_filings
WITH cells AS (
    SELECT *, regexp_replace(value, :outer_space, '', 'g') AS bare,
           abs(try_cast(regexp_extract(value, :number, 1) AS DOUBLE)) < 1e12 AS is_number
    FROM (SELECT r.*, s.fiscal_year AS year FROM filings_raw r
        JOIN standardized_filings s USING (filing_id))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (filing_id, year))))
)
SELECT year AS fiscal_year, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (bare = '') AS n_blank, count(*) FILTER (bare <> value) AS n_padded,
       count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length,
       CASE WHEN regexp_matches(column_name, 'approval|denial')
            THEN count(value) - count(*) FILTER (is_number) END AS n_not_number
FROM cells
GROUP BY year, column_name
