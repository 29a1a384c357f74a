WITH features AS (
    SELECT study_id, spec, feature, max(importance) AS importance
    FROM importance_scores
    WHERE isfinite(importance)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY study_id, spec ORDER BY importance DESC, feature))::INT
       AS rank,
       spec = 'employer' AND rank <= 15 AS shown
FROM features
QUALIFY rank <= if(spec = 'employer', 30, 20)
