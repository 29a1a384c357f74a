-- Every raw filing with the cleaning rules applied, and no row dropped.
WITH numbers AS (
    SELECT filing_id,
           try_cast(regexp_extract(COLUMNS('_(approval|denial)s?$|^fiscal_year$'), :number,
               1) AS DOUBLE)
    FROM filings_raw
), whole AS (
    SELECT filing_id,
           CASE WHEN abs(COLUMNS(* EXCLUDE filing_id)) < 1e12
                THEN trunc(COLUMNS(* EXCLUDE filing_id))::BIGINT END
    FROM numbers
), typed AS (
    SELECT filing_id, row_id, w.fiscal_year,
           coalesce(upper(regexp_replace(employer, :outer_space, '', 'g')), 'NAN') AS employer,
           tax_id, naics,
           coalesce(upper(regexp_replace(city, :outer_space, '', 'g')), 'NAN') AS city,
           coalesce(upper(regexp_replace(state, :outer_space, '', 'g')), 'NAN') AS state,
           repeat('0', 5 - length(regexp_extract(zip, '[0-9]+')))
               || nullif(regexp_extract(zip, '[0-9]+'), '') AS zip,
           coalesce(w.initial_approval, 0) AS initial_approval,
           coalesce(w.initial_denial, 0) AS initial_denial,
           coalesce(w.continuing_approval, 0) AS continuing_approval,
           coalesce(w.continuing_denial, 0) AS continuing_denial,
           coalesce(w.total_approvals, 0) AS total_approvals,
           coalesce(w.total_denials, 0) AS total_denials,
           denial_rate
    FROM filings_raw JOIN whole w USING (filing_id)
)
SELECT * EXCLUDE denial_rate,
       CASE WHEN total_approvals + total_denials > 0
            THEN total_approvals / (total_approvals + total_denials) END AS approval_rate,
       denial_rate,
       CASE WHEN naics IS NULL THEN 'nan'
            ELSE regexp_replace(split_part(naics, ' - ', 1), :outer_space, '',
                'g') END AS naics_code,
       CASE WHEN contains(naics, ' - ')
            THEN regexp_replace(substr(naics, strpos(naics, ' - ') + 3), :outer_space, '', 'g')
       END AS naics_label,
       left(zip, 3) AS zip3,
       total_approvals + total_denials AS total_petitions,
       employer <> 'UNKNOWN' AS employer_known
FROM typed
