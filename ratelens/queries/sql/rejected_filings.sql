-- uses: standardized_filings
SELECT filing_id, if(s.total_petitions <= 0, 'no_outcome', 'bad_state') AS reason,
       list_bool_or([
           text IS NOT NULL
           AND NOT coalesce(abs(try_cast(regexp_extract(text, :number, 1) AS DOUBLE)) < 1e12, false)
           FOR text IN [r.total_approvals, r.total_denials]]) AS unreadable_total,
       r.employer, r.state, r.total_approvals, r.total_denials
FROM filings_raw r JOIN standardized_filings s USING (filing_id)
WHERE s.total_petitions <= 0 OR length(s.state) <> 2
