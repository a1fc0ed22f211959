-- Dense ids from 0 in ascending binary order of the name, per kind.
SELECT 'user' AS kind, user_id AS name,
       CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM triplet_rows WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'song', song_id, CAST(row_number() OVER (ORDER BY song_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT song_id FROM triplet_rows WHERE song_id IS NOT NULL)
