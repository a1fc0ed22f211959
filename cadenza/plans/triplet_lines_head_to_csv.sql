-- Three-field lines among the 200,000 raw triplet lines with the smallest line numbers.
WITH head AS (
    SELECT * FROM triplet_lines ORDER BY line_no LIMIT 200000
), fields AS (
    SELECT line_no,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                             ELSE line END, chr(9)) AS f
    FROM head
)
SELECT line_no, f[1] AS user_id, f[2] AS song_id, f[3] AS play_count
FROM fields
WHERE len(f) = 3
