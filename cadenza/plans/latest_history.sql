-- The latest stored list per seed.
WITH latest AS (
    SELECT seed_id, recommendations, batch_id
    FROM history_log
    QUALIFY row_number() OVER (PARTITION BY seed_id
                               ORDER BY batch_id DESC, written_at DESC,
                                        array_to_string(recommendations, chr(10)) ASC NULLS FIRST) = 1
)
SELECT seed_id, recommendations, batch_id FROM latest
