-- Seeds with a stored list are answered from history; others with a usable vector are computed.
WITH usable AS (
    SELECT song_id, factors[1:5] AS f
    FROM song_vectors
    WHERE factors IS NOT NULL AND len(factors) >= 5
      AND len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) = 5
), latest AS (
    SELECT seed_id, recommendations, batch_id
    FROM history_log
    QUALIFY row_number() OVER (PARTITION BY seed_id
                               ORDER BY batch_id DESC, written_at DESC,
                                        array_to_string(recommendations, chr(10)) ASC NULLS FIRST) = 1
), wanted AS (
    SELECT DISTINCT song_id AS seed_id FROM seed_songs
), misses AS (
    SELECT w.seed_id, u.f FROM wanted w JOIN usable u ON w.seed_id = u.song_id
    WHERE w.seed_id NOT IN (SELECT seed_id FROM latest)
), ranked AS (
    SELECT s.seed_id, u.song_id,
           row_number() OVER (PARTITION BY s.seed_id
                              ORDER BY (s.f[1] - u.f[1]) * (s.f[1] - u.f[1]) + (s.f[2] - u.f[2]) * (s.f[2] - u.f[2])
               + (s.f[3] - u.f[3]) * (s.f[3] - u.f[3]) + (s.f[4] - u.f[4]) * (s.f[4] - u.f[4])
               + (s.f[5] - u.f[5]) * (s.f[5] - u.f[5]), u.song_id) AS rank
    FROM misses s CROSS JOIN usable u
    QUALIFY rank <= 20
)
SELECT l.seed_id, 'history' AS source, l.recommendations
FROM latest l JOIN wanted w ON l.seed_id = w.seed_id
UNION ALL
SELECT seed_id, 'computed', list(song_id ORDER BY rank) FROM ranked GROUP BY seed_id
