-- The streamed log gives the same triplets as the batch count.
SELECT user_id,
       artist_name || '|||' || track_name AS song_id,
       count(*) AS play_count
FROM listens
WHERE user_id <> '' AND artist_name <> '' AND track_name <> ''
GROUP BY 1, 2
