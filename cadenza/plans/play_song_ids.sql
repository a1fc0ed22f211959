-- Every play with its song id; null when the artist or track name is null or empty.
SELECT user_id,
       CASE WHEN artist_name <> '' AND track_name <> ''
            THEN artist_name || '|||' || track_name END AS song_id
FROM listens
