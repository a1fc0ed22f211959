-- Twenty nearest songs per seed as one ordered list.
WITH usable AS (
    SELECT song_id, factors[1:5] AS f
    FROM song_vectors
    WHERE factors IS NOT NULL AND len(factors) >= 5
      AND len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) = 5
), seeds AS (
    SELECT DISTINCT u.song_id AS seed_id, u.f FROM seed_songs s JOIN usable u ON s.song_id = u.song_id
), ranked AS (
    SELECT s.seed_id, u.song_id,
           row_number() OVER (PARTITION BY s.seed_id
                              ORDER BY (s.f[1] - u.f[1]) * (s.f[1] - u.f[1]) + (s.f[2] - u.f[2]) * (s.f[2] - u.f[2])
               + (s.f[3] - u.f[3]) * (s.f[3] - u.f[3]) + (s.f[4] - u.f[4]) * (s.f[4] - u.f[4])
               + (s.f[5] - u.f[5]) * (s.f[5] - u.f[5]), u.song_id) AS rank
    FROM seeds s CROSS JOIN usable u
    QUALIFY rank <= 20
)
SELECT seed_id, list(song_id ORDER BY rank) AS recommendations FROM ranked GROUP BY seed_id
