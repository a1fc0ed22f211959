-- Counted plays per song and UTC calendar month (null month for plays without a time).
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month,
       artist_name || '|||' || track_name AS song_id,
       count(*) AS plays
FROM listens
WHERE user_id <> '' AND artist_name <> '' AND track_name <> ''
GROUP BY 1, 2
