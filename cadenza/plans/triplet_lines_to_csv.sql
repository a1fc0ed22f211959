-- Three-field raw triplet lines as text rows, keeping the line number.
WITH fields AS (
    SELECT line_no,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                             ELSE line END, chr(9)) AS f
    FROM triplet_lines
)
SELECT line_no, f[1] AS user_id, f[2] AS song_id, f[3] AS play_count
FROM fields
WHERE len(f) = 3
