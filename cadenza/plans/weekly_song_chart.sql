WITH plays AS (
    SELECT user_id, ts::TIMESTAMP AS ts, artist_name || '|||' || track_name AS song_id
    FROM listens
    WHERE user_id <> '' AND artist_name <> '' AND track_name <> '' AND ts IS NOT NULL
), counts AS (
    SELECT date_trunc('week', ts)::DATE AS week, song_id, count(*) AS plays FROM plays GROUP BY ALL
), chart AS (
    SELECT week, row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS rank, song_id, plays
    FROM counts
    QUALIFY rank <= 100
)
SELECT c.week, c.rank, c.song_id, c.plays,
       (SELECT rank FROM chart p WHERE p.song_id = c.song_id AND p.week = c.week - 7) AS previous_rank,
       (SELECT min(rank) FROM chart p WHERE p.song_id = c.song_id AND p.week <= c.week) AS best_rank,
       (SELECT count(*) FROM chart p WHERE p.song_id = c.song_id AND p.week <= c.week) AS weeks_on_chart
FROM chart c
