-- Per song: sum of parsed counts (0 if none parse) and number of rows.
WITH typed AS (
    SELECT song_id,
           CASE WHEN regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
                THEN TRY_CAST(trim(play_count, ' ') AS BIGINT) END AS n
    FROM triplet_rows
    WHERE song_id IS NOT NULL
)
SELECT song_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_plays, count(*) AS n_rows
FROM typed
GROUP BY song_id
