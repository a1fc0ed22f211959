-- Stored play counts plus the plays of a new log, per user and song.
WITH stored AS (
    SELECT user_id, song_id, TRY_CAST(trim(play_count, ' ') AS BIGINT) AS n
    FROM triplet_rows
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
), played AS (
    SELECT user_id, artist_name || '|||' || track_name AS song_id, 1 AS n
    FROM listens
    WHERE user_id <> '' AND artist_name <> '' AND track_name <> ''
)
SELECT user_id, song_id, CAST(sum(n) AS BIGINT) AS play_count
FROM (SELECT * FROM stored WHERE n IS NOT NULL UNION ALL SELECT * FROM played)
GROUP BY 1, 2
