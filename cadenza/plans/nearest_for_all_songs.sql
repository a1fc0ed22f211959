-- Twenty nearest usable songs of every usable song (squared Euclidean distance).
WITH usable AS (
    SELECT song_id, factors[1:5] AS f
    FROM song_vectors
    WHERE factors IS NOT NULL AND len(factors) >= 5
      AND len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) = 5
), scored AS (
    SELECT s.song_id AS seed_id, u.song_id,
           (s.f[1] - u.f[1]) * (s.f[1] - u.f[1]) + (s.f[2] - u.f[2]) * (s.f[2] - u.f[2])
           + (s.f[3] - u.f[3]) * (s.f[3] - u.f[3]) + (s.f[4] - u.f[4]) * (s.f[4] - u.f[4])
           + (s.f[5] - u.f[5]) * (s.f[5] - u.f[5]) AS distance
    FROM usable s CROSS JOIN usable u
)
SELECT seed_id,
       CAST(row_number() OVER (PARTITION BY seed_id ORDER BY distance, song_id) AS INTEGER) AS rank,
       song_id, distance
FROM scored
QUALIFY rank <= 20
