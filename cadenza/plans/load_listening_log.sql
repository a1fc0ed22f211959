-- Triplets within the length limits from raw log lines without the header; NA and empty are missing.
WITH lines AS (
    SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM listen_lines
    WHERE line_no <> (SELECT min(line_no) FROM listen_lines)
), counted AS (
    SELECT f[1] AS user_id, f[4] || '|||' || f[6] AS song_id, count(*) AS play_count
    FROM lines
    WHERE len(f) = 6 AND f[1] NOT IN ('', 'NA') AND f[4] NOT IN ('', 'NA') AND f[6] NOT IN ('', 'NA')
    GROUP BY 1, 2
)
SELECT user_id, song_id, play_count
FROM counted
WHERE length(user_id) <= 12 AND length(song_id) <= 59 AND play_count <= 999
