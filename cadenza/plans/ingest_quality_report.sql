-- Rows per outcome of every ingest check.
WITH log AS (
    SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                             ELSE line END, chr(9)) AS f
    FROM listen_lines
), trip AS (
    SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                             ELSE line END, chr(9)) AS f
    FROM triplet_lines
), outcomes AS (
    SELECT 'listen_lines' AS source,
           CASE WHEN len(f) <> 6 THEN 'malformed'
                WHEN f[1] <> '' AND f[4] <> '' AND f[6] <> '' THEN 'counted'
                ELSE 'not counted' END AS outcome
    FROM log
    UNION ALL
    SELECT 'triplet_lines', CASE WHEN len(f) = 3 THEN 'accepted' ELSE 'rejected' END FROM trip
    UNION ALL
    SELECT 'triplet_rows',
           CASE WHEN user_id IS NULL OR song_id IS NULL OR play_count IS NULL
                     OR length(user_id) > 12 OR length(song_id) > 59 OR length(play_count) > 3
                THEN 'length'
                WHEN NOT regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
                     OR TRY_CAST(trim(play_count, ' ') AS BIGINT) IS NULL THEN 'count'
                ELSE 'ok' END
    FROM triplet_rows
    UNION ALL
    SELECT 'song_requests',
           CASE WHEN msg_key IS NOT NULL AND regexp_full_match(msg_value, '[0-9]{10}-?[0-9]+')
                     AND TRY_CAST(substr(msg_value, 11) AS INTEGER) IS NOT NULL
                THEN 'valid' ELSE 'malformed' END
    FROM song_requests
    UNION ALL
    SELECT 'song_vectors',
           CASE WHEN factors IS NULL THEN 'null list'
                WHEN len(factors) < 5 THEN 'too short'
                WHEN len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) < 5 THEN 'null value'
                ELSE 'usable' END
    FROM song_vectors
    UNION ALL
    SELECT 'fm_examples', CASE WHEN len(indices) = len("values") THEN 'accepted' ELSE 'rejected' END
    FROM fm_examples
)
SELECT source, outcome, count(*) AS rows FROM outcomes GROUP BY source, outcome
