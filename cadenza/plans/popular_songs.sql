-- Songs with more than 150 total plays, ranked by total then song id.
WITH typed AS (
    SELECT song_id,
           CASE WHEN regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
                THEN TRY_CAST(trim(play_count, ' ') AS BIGINT) END AS n
    FROM triplet_rows
    WHERE song_id IS NOT NULL
), totals AS (
    SELECT song_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_plays FROM typed GROUP BY song_id
)
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, song_id) AS INTEGER) AS rank,
       song_id, total_plays
FROM totals
WHERE total_plays > 150
