-- Rows whose parsed count is above 5.
WITH typed AS (
    SELECT user_id, song_id,
           CASE WHEN regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
                THEN TRY_CAST(trim(play_count, ' ') AS BIGINT) END AS play_count
    FROM triplet_rows
)
SELECT user_id, song_id, play_count FROM typed WHERE play_count > 5
