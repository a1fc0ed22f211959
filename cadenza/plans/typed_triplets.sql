-- Triplets with the count parsed as a 64-bit integer (null unless an optional sign and digits).
SELECT user_id, song_id,
       CASE WHEN regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(play_count, ' ') AS BIGINT) END AS play_count
FROM triplet_rows
