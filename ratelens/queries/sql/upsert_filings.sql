SELECT filing_id, NULL::BIGINT AS update_id, * EXCLUDE filing_id
FROM filings_raw ANTI JOIN filing_updates USING (filing_id)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, received_at, withdrawn)
FROM filing_updates
QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY issued_at DESC, update_id DESC) = 1
    AND NOT withdrawn
