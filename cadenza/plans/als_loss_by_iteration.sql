-- Regularized loss after every half-step of the constant-start run:
-- sum (r - 5 a b)^2 + 5 * (sum a^2 + sum b^2).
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
SELECT 1 AS iteration, 'user' AS side,
    (SELECT sum((o.r - 5 * u.a * s.b) * (o.r - 5 * u.a * s.b))
        FROM obs o JOIN u1 u USING (user_id) JOIN s0 s USING (song_id))
     + 5 * ((SELECT sum(a * a) FROM u1) + (SELECT sum(b * b) FROM s0)) AS loss
UNION ALL
SELECT 1, 'song',
    (SELECT sum((o.r - 5 * u.a * s.b) * (o.r - 5 * u.a * s.b))
        FROM obs o JOIN u1 u USING (user_id) JOIN s1 s USING (song_id))
     + 5 * ((SELECT sum(a * a) FROM u1) + (SELECT sum(b * b) FROM s1))
UNION ALL
SELECT 2 AS iteration, 'user' AS side,
    (SELECT sum((o.r - 5 * u.a * s.b) * (o.r - 5 * u.a * s.b))
        FROM obs o JOIN u2 u USING (user_id) JOIN s1 s USING (song_id))
     + 5 * ((SELECT sum(a * a) FROM u2) + (SELECT sum(b * b) FROM s1)) AS loss
UNION ALL
SELECT 2, 'song',
    (SELECT sum((o.r - 5 * u.a * s.b) * (o.r - 5 * u.a * s.b))
        FROM obs o JOIN u2 u USING (user_id) JOIN s2 s USING (song_id))
     + 5 * ((SELECT sum(a * a) FROM u2) + (SELECT sum(b * b) FROM s2))
UNION ALL
SELECT 3 AS iteration, 'user' AS side,
    (SELECT sum((o.r - 5 * u.a * s.b) * (o.r - 5 * u.a * s.b))
        FROM obs o JOIN u3 u USING (user_id) JOIN s2 s USING (song_id))
     + 5 * ((SELECT sum(a * a) FROM u3) + (SELECT sum(b * b) FROM s2)) AS loss
UNION ALL
SELECT 3, 'song',
    (SELECT sum((o.r - 5 * u.a * s.b) * (o.r - 5 * u.a * s.b))
        FROM obs o JOIN u3 u USING (user_id) JOIN s3 s USING (song_id))
     + 5 * ((SELECT sum(a * a) FROM u3) + (SELECT sum(b * b) FROM s3))
