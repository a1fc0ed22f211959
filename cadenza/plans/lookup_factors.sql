-- The usable vector of each seed song.
WITH usable AS (
    SELECT song_id, factors[1:5] AS factors
    FROM song_vectors
    WHERE factors IS NOT NULL AND len(factors) >= 5
      AND len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) = 5
)
SELECT s.seed_no, s.song_id, u.factors
FROM seed_songs s JOIN usable u ON s.song_id = u.song_id
