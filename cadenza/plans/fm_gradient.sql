-- Logistic-loss gradient of the weights summed per feature over labelled examples.
WITH accepted AS (
    SELECT row_id, label, indices, "values" FROM fm_examples WHERE label IS NOT NULL AND len(indices) = len("values")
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
), per AS (
    SELECT t.*, s.s1, s.s2, s.s3, s.s4,
           CASE WHEN t.label = 1 THEN 1.0 ELSE -1.0 END AS y,
           0.5 * ((s1 * s1 - q1) + (s2 * s2 - q2) + (s3 * s3 - q3) + (s4 * s4 - q4)) AS phi
    FROM terms t JOIN sums s ON t.row_id = s.row_id
), g AS (
    SELECT feature, -y / (1 + exp(y * phi)) AS c, x, s1, s2, s3, s4, v1, v2, v3, v4 FROM per WHERE x <> 0
)
SELECT feature, count(*) AS n_rows,
       [sum(c * x * (s1 - x * v1)), sum(c * x * (s2 - x * v2)),
        sum(c * x * (s3 - x * v3)), sum(c * x * (s4 - x * v4))] AS gradient
FROM g GROUP BY feature
