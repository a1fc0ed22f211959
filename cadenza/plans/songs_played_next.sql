WITH plays AS (
    SELECT DISTINCT user_id, ts::TIMESTAMP AS ts, artist_name || '|||' || track_name AS song_id
    FROM listens
    WHERE user_id <> '' AND artist_name <> '' AND track_name <> '' AND ts IS NOT NULL
), times AS (
    SELECT user_id, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT user_id, ts FROM plays)
), changes AS (
    SELECT a.song_id, b.song_id AS next_id, count(*) AS transitions
    FROM plays a
    JOIN times t ON t.user_id = a.user_id AND t.ts = a.ts AND epoch_us(t.next_ts) - epoch_us(t.ts) <= 1800000000
    JOIN plays b ON b.user_id = a.user_id AND b.ts = t.next_ts AND b.song_id <> a.song_id
    GROUP BY ALL
)
SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY transitions DESC, next_id) AS rank, next_id,
       transitions, transitions / sum(transitions) OVER (PARTITION BY song_id) AS share
FROM changes
QUALIFY rank <= 20
