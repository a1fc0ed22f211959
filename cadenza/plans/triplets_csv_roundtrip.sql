-- A CSV round trip returns the triplet rows unchanged.
SELECT user_id, song_id, play_count FROM triplet_rows
