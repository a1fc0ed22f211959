-- The second tab-separated field of each line with at least two fields, trimmed of characters
-- with code 32 or below, under the constant key "key".
WITH fields AS (SELECT line_no, string_split(line, chr(9)) AS f FROM triplet_lines)
SELECT line_no, 'key' AS msg_key,
       regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS msg_value
FROM fields
WHERE len(f) >= 2
