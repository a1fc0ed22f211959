WITH timed AS (
    SELECT user_id, ts::TIMESTAMP AS ts,
           CASE WHEN user_id <> '' AND artist_name <> '' AND track_name <> ''
                THEN artist_name || '|||' || track_name END AS song_id
    FROM listens
    WHERE ts IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) <= 1800000000
                   THEN 0 ELSE 1 END AS starts
    FROM timed
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS plays,
       count(DISTINCT song_id) AS songs
FROM numbered
GROUP BY user_id, session_no
