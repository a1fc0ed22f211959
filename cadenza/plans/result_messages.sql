-- One message per accepted request whose song has a usable vector, listing its 20 nearest songs.
WITH decoded AS (
    SELECT seq, msg_key AS song_id, CAST(substr(msg_value, 1, 10) AS BIGINT) AS request_ts,
           TRY_CAST(substr(msg_value, 11) AS INTEGER) AS client_id
    FROM song_requests
    WHERE msg_key IS NOT NULL AND regexp_full_match(msg_value, '[0-9]{10}-?[0-9]+')
      AND TRY_CAST(substr(msg_value, 11) AS INTEGER) IS NOT NULL
), usable AS (
    SELECT song_id, factors[1:5] AS f
    FROM song_vectors
    WHERE factors IS NOT NULL AND len(factors) >= 5
      AND len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) = 5
), gated AS (
    SELECT seq, song_id,
           coalesce(request_ts >= max(request_ts) OVER (PARTITION BY client_id ORDER BY seq
                                                        ROWS BETWEEN UNBOUNDED PRECEDING
                                                                 AND 1 PRECEDING), true) AS accepted
    FROM decoded
), served AS (
    SELECT g.seq, g.song_id FROM gated g WHERE accepted AND g.song_id IN (SELECT song_id FROM usable)
), seeds AS (
    SELECT DISTINCT u.song_id AS seed_id, u.f FROM served s JOIN usable u ON s.song_id = u.song_id
), ranked AS (
    SELECT s.seed_id, u.song_id,
           row_number() OVER (PARTITION BY s.seed_id
                              ORDER BY (s.f[1] - u.f[1]) * (s.f[1] - u.f[1]) + (s.f[2] - u.f[2]) * (s.f[2] - u.f[2])
               + (s.f[3] - u.f[3]) * (s.f[3] - u.f[3]) + (s.f[4] - u.f[4]) * (s.f[4] - u.f[4])
               + (s.f[5] - u.f[5]) * (s.f[5] - u.f[5]), u.song_id) AS rank
    FROM seeds s CROSS JOIN usable u
    QUALIFY rank <= 20
), lists AS (
    SELECT seed_id, string_agg(song_id, ', ' ORDER BY rank) AS msg_value FROM ranked GROUP BY seed_id
)
SELECT s.seq, s.song_id AS msg_key, l.msg_value FROM served s JOIN lists l ON s.song_id = l.seed_id
