-- Number of observations and mean squared error of the predictions.
WITH usable AS (
    SELECT song_id, factors[1:5] AS f
    FROM song_vectors
    WHERE factors IS NOT NULL AND len(factors) >= 5
      AND len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) = 5
), obs AS (
    SELECT t.user_id, t.song_id, TRY_CAST(trim(t.play_count, ' ') AS BIGINT) AS play_count,
           CAST(TRY_CAST(trim(t.play_count, ' ') AS BIGINT) AS DOUBLE) AS r, u.f
    FROM triplet_rows t JOIN usable u ON t.song_id = u.song_id
    WHERE t.user_id IS NOT NULL AND regexp_full_match(trim(t.play_count, ' '), '-?[0-9]+')
      AND TRY_CAST(trim(t.play_count, ' ') AS BIGINT) IS NOT NULL
),
sums AS (
    SELECT user_id, sum(f[1] * f[1]) AS g00, sum(f[2] * f[1]) AS g10, sum(f[2] * f[2]) AS g11, sum(f[3] * f[1]) AS g20, sum(f[3] * f[2]) AS g21, sum(f[3] * f[3]) AS g22, sum(f[4] * f[1]) AS g30, sum(f[4] * f[2]) AS g31, sum(f[4] * f[3]) AS g32, sum(f[4] * f[4]) AS g33, sum(f[5] * f[1]) AS g40, sum(f[5] * f[2]) AS g41, sum(f[5] * f[3]) AS g42, sum(f[5] * f[4]) AS g43, sum(f[5] * f[5]) AS g44, sum(r * f[1]) AS b0, sum(r * f[2]) AS b1, sum(r * f[3]) AS b2, sum(r * f[4]) AS b3, sum(r * f[5]) AS b4
    FROM obs GROUP BY user_id
),
c0a AS (SELECT *, sqrt(g00 + 1) AS l00 FROM sums),
c0b AS (SELECT *, (g10) / l00 AS l10, (g20) / l00 AS l20, (g30) / l00 AS l30, (g40) / l00 AS l40 FROM c0a),
c1a AS (SELECT *, sqrt(g11 + 1 - l10 * l10) AS l11 FROM c0b),
c1b AS (SELECT *, (g21 - l20 * l10) / l11 AS l21, (g31 - l30 * l10) / l11 AS l31, (g41 - l40 * l10) / l11 AS l41 FROM c1a),
c2a AS (SELECT *, sqrt(g22 + 1 - l20 * l20 - l21 * l21) AS l22 FROM c1b),
c2b AS (SELECT *, (g32 - l30 * l20 - l31 * l21) / l22 AS l32, (g42 - l40 * l20 - l41 * l21) / l22 AS l42 FROM c2a),
c3a AS (SELECT *, sqrt(g33 + 1 - l30 * l30 - l31 * l31 - l32 * l32) AS l33 FROM c2b),
c3b AS (SELECT *, (g43 - l40 * l30 - l41 * l31 - l42 * l32) / l33 AS l43 FROM c3a),
c4a AS (SELECT *, sqrt(g44 + 1 - l40 * l40 - l41 * l41 - l42 * l42 - l43 * l43) AS l44 FROM c3b),
y0s AS (SELECT *, (b0) / l00 AS y0 FROM c4a),
y1s AS (SELECT *, (b1 - l10 * y0) / l11 AS y1 FROM y0s),
y2s AS (SELECT *, (b2 - l20 * y0 - l21 * y1) / l22 AS y2 FROM y1s),
y3s AS (SELECT *, (b3 - l30 * y0 - l31 * y1 - l32 * y2) / l33 AS y3 FROM y2s),
y4s AS (SELECT *, (b4 - l40 * y0 - l41 * y1 - l42 * y2 - l43 * y3) / l44 AS y4 FROM y3s),
x4s AS (SELECT *, (y4) / l44 AS x4 FROM y4s),
x3s AS (SELECT *, (y3 - l43 * x4) / l33 AS x3 FROM x4s),
x2s AS (SELECT *, (y2 - l32 * x3 - l42 * x4) / l22 AS x2 FROM x3s),
x1s AS (SELECT *, (y1 - l21 * x2 - l31 * x3 - l41 * x4) / l11 AS x1 FROM x2s),
x0s AS (SELECT *, (y0 - l10 * x1 - l20 * x2 - l30 * x3 - l40 * x4) / l00 AS x0 FROM x1s),
fitted AS (SELECT user_id, [x0, x1, x2, x3, x4] AS factors FROM x0s), scored AS (
    SELECT o.r, a.factors[1] * o.f[1] + a.factors[2] * o.f[2] + a.factors[3] * o.f[3] + a.factors[4] * o.f[4] + a.factors[5] * o.f[5] AS prediction
    FROM obs o JOIN fitted a ON o.user_id = a.user_id
)
SELECT count(*) AS n_rows, avg((r - prediction) * (r - prediction)) AS mse FROM scored
