-- Integer-id ratings of rows with a user, a song and a parsed count.
WITH users AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
    FROM (SELECT DISTINCT user_id FROM triplet_rows WHERE user_id IS NOT NULL)
), songs AS (
    SELECT song_id, CAST(row_number() OVER (ORDER BY song_id) - 1 AS INTEGER) AS song_idx
    FROM (SELECT DISTINCT song_id FROM triplet_rows WHERE song_id IS NOT NULL)
), typed AS (
    SELECT user_id, song_id,
           CASE WHEN regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
                THEN TRY_CAST(trim(play_count, ' ') AS BIGINT) END AS n
    FROM triplet_rows
)
SELECT u.user_idx, s.song_idx, CAST(t.n AS DOUBLE) AS rating
FROM typed t JOIN users u ON t.user_id = u.user_id JOIN songs s ON t.song_id = s.song_id
WHERE t.n IS NOT NULL
