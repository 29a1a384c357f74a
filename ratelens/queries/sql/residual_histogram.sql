-- uses: best_model_residuals
WITH span AS (
    SELECT run_id, if(count(DISTINCT residual) = 1, 0.5, 0)::DOUBLE AS margin,
           min(residual) - margin AS lo, max(residual) + margin AS hi, unnest(range(60))::INT AS bin
    FROM best_model_residuals
    GROUP BY run_id
), bins AS (
    SELECT run_id, bin, lo + bin * ((hi - lo) / 60) AS bin_lo,
           if(bin = 59, hi, lo + (bin + 1) * ((hi - lo) / 60)) AS bin_hi
    FROM span
)
SELECT b.*, count(residual) AS n
FROM bins b LEFT JOIN best_model_residuals r
  ON r.run_id = b.run_id AND bin_lo <= residual AND (residual < bin_hi OR bin = 59)
GROUP BY ALL
