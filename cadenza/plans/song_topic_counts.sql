-- Messages per song: the trimmed second field of every line with at least two.
SELECT regexp_replace(string_split(line, chr(9))[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS song_id,
       count(*) AS messages
FROM triplet_lines
WHERE len(string_split(line, chr(9))) >= 2
GROUP BY 1
