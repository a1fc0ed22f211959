-- Rows whose song contains "copper" in any letter case, numbered by count then user and song.
WITH typed AS (
    SELECT user_id, song_id,
           CASE WHEN regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
                THEN TRY_CAST(trim(play_count, ' ') AS BIGINT) END AS play_count
    FROM triplet_rows
    WHERE regexp_matches(song_id, '(?i)copper')
)
SELECT row_number() OVER (ORDER BY play_count DESC NULLS LAST, user_id ASC NULLS LAST,
                                   song_id ASC NULLS LAST) AS rank,
       user_id, song_id, play_count
FROM typed
