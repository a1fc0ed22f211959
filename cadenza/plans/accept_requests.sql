-- A request passes when its time is at least the largest earlier time of the same client.
WITH decoded AS (
    SELECT seq, msg_key AS song_id, CAST(substr(msg_value, 1, 10) AS BIGINT) AS request_ts,
           TRY_CAST(substr(msg_value, 11) AS INTEGER) AS client_id
    FROM song_requests
    WHERE msg_key IS NOT NULL AND regexp_full_match(msg_value, '[0-9]{10}-?[0-9]+')
      AND TRY_CAST(substr(msg_value, 11) AS INTEGER) IS NOT NULL
)
SELECT seq, client_id, song_id, request_ts,
       coalesce(request_ts >= max(request_ts) OVER (PARTITION BY client_id ORDER BY seq
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                true) AS accepted
FROM decoded
