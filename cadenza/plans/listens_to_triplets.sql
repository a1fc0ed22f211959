-- Plays per (user, song) over log rows with a non-empty user, artist and track.
SELECT user_id,
       artist_name || '|||' || track_name AS song_id,
       count(*) AS play_count
FROM listens
WHERE user_id <> '' AND artist_name <> '' AND track_name <> ''
GROUP BY 1, 2
