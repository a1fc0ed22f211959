-- Constant-start alternating least squares (k = 5, reg = 1, 3 iterations) in its exact
-- scalar form: all five components of every vector stay equal.
WITH obs AS (
    SELECT user_id, song_id, CAST(TRY_CAST(trim(play_count, ' ') AS BIGINT) AS DOUBLE) AS r
    FROM triplet_rows
    WHERE length(user_id) <= 12 AND length(song_id) <= 59 AND length(play_count) <= 3
      AND regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
      AND TRY_CAST(trim(play_count, ' ') AS BIGINT) IS NOT NULL
),
s0 AS (SELECT DISTINCT song_id, 0.5 AS b FROM obs),
u1 AS (
    SELECT o.user_id, sum(o.r * s.b) / (5 * sum(s.b * s.b) + 1) AS a
    FROM obs o JOIN s0 s USING (song_id) GROUP BY o.user_id
),
s1 AS (
    SELECT o.song_id, sum(o.r * u.a) / (5 * sum(u.a * u.a) + 1) AS b
    FROM obs o JOIN u1 u USING (user_id) GROUP BY o.song_id
),
u2 AS (
    SELECT o.user_id, sum(o.r * s.b) / (5 * sum(s.b * s.b) + 1) AS a
    FROM obs o JOIN s1 s USING (song_id) GROUP BY o.user_id
),
s2 AS (
    SELECT o.song_id, sum(o.r * u.a) / (5 * sum(u.a * u.a) + 1) AS b
    FROM obs o JOIN u2 u USING (user_id) GROUP BY o.song_id
),
u3 AS (
    SELECT o.user_id, sum(o.r * s.b) / (5 * sum(s.b * s.b) + 1) AS a
    FROM obs o JOIN s2 s USING (song_id) GROUP BY o.user_id
),
s3 AS (
    SELECT o.song_id, sum(o.r * u.a) / (5 * sum(u.a * u.a) + 1) AS b
    FROM obs o JOIN u3 u USING (user_id) GROUP BY o.song_id
)
SELECT 'user' AS side, user_id AS id, [a, a, a, a, a] AS factors FROM u3
UNION ALL
SELECT 'song', song_id, [b, b, b, b, b] FROM s3
