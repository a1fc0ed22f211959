-- Hundred most cosine-similar songs of each seed; zero vectors take no part.
WITH usable AS (
    SELECT song_id, factors[1:5] AS f
    FROM song_vectors
    WHERE factors IS NOT NULL AND len(factors) >= 5
      AND len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) = 5
), nonzero AS (
    SELECT song_id, f,
           sqrt(f[1] * f[1] + f[2] * f[2] + f[3] * f[3] + f[4] * f[4] + f[5] * f[5]) AS n
    FROM usable
    WHERE f[1] * f[1] + f[2] * f[2] + f[3] * f[3] + f[4] * f[4] + f[5] * f[5] > 0
), seeds AS (
    SELECT DISTINCT v.song_id AS seed_id, v.f, v.n
    FROM seed_songs s JOIN nonzero v ON s.song_id = v.song_id
), scored AS (
    SELECT s.seed_id, v.song_id,
           (s.f[1] * v.f[1] + s.f[2] * v.f[2] + s.f[3] * v.f[3] + s.f[4] * v.f[4]
            + s.f[5] * v.f[5]) / (s.n * v.n) AS similarity
    FROM seeds s CROSS JOIN nonzero v
)
SELECT seed_id,
       CAST(row_number() OVER (PARTITION BY seed_id ORDER BY similarity DESC, song_id) AS INTEGER)
           AS rank,
       song_id, similarity
FROM scored
QUALIFY rank <= 100
