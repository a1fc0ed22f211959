-- Rows, distinct users, distinct songs and total parsed plays.
SELECT count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT song_id) AS n_songs,
       CAST(sum(CASE WHEN regexp_full_match(trim(play_count, ' '), '-?[0-9]+')
                     THEN TRY_CAST(trim(play_count, ' ') AS BIGINT) END) AS BIGINT) AS total_plays
FROM triplet_rows
