-- Each user's ten most played songs (parsed counts summed per user and song).
WITH plays AS (
    SELECT user_id, song_id,
           CAST(sum(TRY_CAST(trim(play_count, ' ') AS BIGINT)) AS BIGINT) AS plays
    FROM triplet_rows
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL
      AND regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
      AND TRY_CAST(trim(play_count, ' ') AS BIGINT) IS NOT NULL
    GROUP BY user_id, song_id
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song_id) AS INTEGER) AS rank,
       song_id, plays
FROM plays
QUALIFY rank <= 10
