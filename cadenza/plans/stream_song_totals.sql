-- Counted plays per song over the whole log.
SELECT artist_name || '|||' || track_name AS song_id, count(*) AS plays
FROM listens
WHERE user_id <> '' AND artist_name <> '' AND track_name <> ''
GROUP BY 1
