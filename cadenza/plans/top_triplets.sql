-- The three largest rows compared as text on user, song, then count (nulls lowest).
SELECT CAST(row_number() OVER (ORDER BY user_id DESC NULLS LAST, song_id DESC NULLS LAST,
                                        play_count DESC NULLS LAST) AS INTEGER) AS rank,
       user_id, song_id, play_count
FROM triplet_rows
ORDER BY rank
LIMIT 3
