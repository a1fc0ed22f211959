-- Rows whose three texts are present and within 12, 59 and 3 characters.
SELECT user_id, song_id, play_count
FROM triplet_rows
WHERE length(user_id) <= 12 AND length(song_id) <= 59 AND length(play_count) <= 3
