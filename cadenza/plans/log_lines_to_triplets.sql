-- Triplets from raw six-field log lines (one trailing carriage return removed).
WITH cleaned AS (
    SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM listen_lines
), fields AS (
    SELECT string_split(line, chr(9)) AS f FROM cleaned
)
SELECT f[1] AS user_id, f[4] || '|||' || f[6] AS song_id, count(*) AS play_count
FROM fields
WHERE len(f) = 6 AND f[1] <> '' AND f[4] <> '' AND f[6] <> ''
GROUP BY 1, 2
