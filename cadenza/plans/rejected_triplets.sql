-- Rows failing a null or length test (reason length) or holding an unparsable count (count).
WITH flagged AS (
    SELECT *,
           CASE WHEN user_id IS NULL OR song_id IS NULL OR play_count IS NULL
                     OR length(user_id) > 12 OR length(song_id) > 59 OR length(play_count) > 3
                THEN 'length'
                WHEN NOT regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
                     OR TRY_CAST(trim(play_count, ' ') AS BIGINT) IS NULL
                THEN 'count' END AS reason
    FROM triplet_rows
)
SELECT user_id, song_id, play_count,
       CAST(length(user_id) AS INTEGER) AS user_len,
       CAST(length(song_id) AS INTEGER) AS song_len,
       CAST(length(play_count) AS INTEGER) AS count_len,
       reason
FROM flagged
WHERE reason IS NOT NULL
