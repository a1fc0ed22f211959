-- The plain-text report of each seed's latest list.
WITH latest AS (
    SELECT seed_id, recommendations, batch_id
    FROM history_log
    QUALIFY row_number() OVER (PARTITION BY seed_id
                               ORDER BY batch_id DESC, written_at DESC,
                                        array_to_string(recommendations, chr(10)) ASC NULLS FIRST) = 1
)
SELECT seed_id,
       CASE WHEN recommendations IS NULL THEN ''
            ELSE 'Track Name: ' || seed_id || chr(10) || 'Recommendation List: '
                 || array_to_string(recommendations, ', ') || chr(10) || chr(10) END AS report
FROM latest
