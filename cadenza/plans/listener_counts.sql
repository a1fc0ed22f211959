-- Plays and distinct listeners per song over counted log rows.
SELECT artist_name || '|||' || track_name AS song_id,
       count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM listens
WHERE user_id <> '' AND artist_name <> '' AND track_name <> ''
GROUP BY 1
