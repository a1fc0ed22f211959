-- One song id, the most played spelling, for track names equal but for outer spaces and letter case.
WITH spellings AS (
    SELECT artist_name, track_name, count(*) AS plays
    FROM listens
    WHERE user_id <> '' AND artist_name <> '' AND track_name <> ''
    GROUP BY 1, 2
)
SELECT artist_name, track_name,
       artist_name || '|||' || first_value(track_name) OVER (
           PARTITION BY artist_name, lower(trim(track_name, ' ')) ORDER BY plays DESC, track_name) AS song_id,
       plays
FROM spellings
