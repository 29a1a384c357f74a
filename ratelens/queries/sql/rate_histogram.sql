-- uses: clean_filings
WITH span AS (
    SELECT if(count(DISTINCT approval_rate) = 1, 0.5, 0)::DOUBLE AS margin,
           min(approval_rate) - margin AS lo, max(approval_rate) + margin AS hi,
           unnest(range(50))::INT AS bin
    FROM clean_filings
    HAVING count(*) > 0
), bins AS (
    SELECT bin, lo + bin * ((hi - lo) / 50) AS bin_lo,
           if(bin = 49, hi, lo + (bin + 1) * ((hi - lo) / 50)) AS bin_hi
    FROM span
)
SELECT bins.*, count(approval_rate) AS n_filings
FROM bins LEFT JOIN clean_filings
    ON bin_lo <= approval_rate AND (approval_rate < bin_hi OR bin = 49)
GROUP BY ALL
