-- Mean log loss of the published score over labelled examples (p clipped).
WITH accepted AS (
    SELECT row_id, label, indices, "values" FROM fm_examples WHERE len(indices) = len("values")
), pairs AS (
    SELECT row_id, label, unnest(indices) AS feature, unnest("values") AS x FROM accepted
), merged AS (
    SELECT row_id, label, feature, sum(x) AS x FROM pairs GROUP BY row_id, label, feature
), terms AS (
    SELECT m.row_id, m.label, m.feature, m.x,
           coalesce(w.weights[1], 0) AS v1, coalesce(w.weights[2], 0) AS v2,
           coalesce(w.weights[3], 0) AS v3, coalesce(w.weights[4], 0) AS v4
    FROM merged m LEFT JOIN fm_weights w ON m.feature = w.feature
), sums AS (
    SELECT row_id,
           sum(x * v1) AS s1, sum(x * v2) AS s2, sum(x * v3) AS s3, sum(x * v4) AS s4,
           sum(x * x * v1 * v1) AS q1, sum(x * x * v2 * v2) AS q2,
           sum(x * x * v3 * v3) AS q3, sum(x * x * v4 * v4) AS q4
    FROM terms GROUP BY row_id
), scored AS (
    SELECT a.row_id, a.label, coalesce(0.5 * ((s1 * s1 - q1) + (s2 * s2 - q2) + (s3 * s3 - q3) + (s4 * s4 - q4)), 0) AS phi
    FROM accepted a LEFT JOIN sums s ON a.row_id = s.row_id
), probs AS (
    SELECT CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END AS y,
           least(greatest(1 / (1 + exp(-phi)), 1e-15), 1 - 1e-15) AS p
    FROM scored WHERE label IS NOT NULL
)
SELECT count(*) AS n_rows, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss FROM probs
