WITH distinct_rows AS (
    SELECT user_id, ts, artist_id, artist_name, track_id, track_name, count(*) AS n
    FROM listens
    GROUP BY ALL
)
SELECT ts::TIMESTAMP::DATE AS day, sum(n)::BIGINT AS plays, sum(n - 1)::BIGINT AS repeats
FROM distinct_rows
GROUP BY ALL
