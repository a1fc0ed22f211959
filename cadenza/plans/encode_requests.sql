-- Request messages for the seed songs at 1767225600 from client 42.
SELECT seed_no, song_id AS msg_key, '1767225600' || '42' AS msg_value FROM seed_songs
