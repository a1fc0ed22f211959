-- Valid request messages: key present, 10 digits of epoch seconds, then a 32-bit client code.
WITH decoded AS (
    SELECT seq, msg_key AS song_id, CAST(substr(msg_value, 1, 10) AS BIGINT) AS request_ts,
           TRY_CAST(substr(msg_value, 11) AS INTEGER) AS client_id
    FROM song_requests
    WHERE msg_key IS NOT NULL AND regexp_full_match(msg_value, '[0-9]{10}-?[0-9]+')
      AND TRY_CAST(substr(msg_value, 11) AS INTEGER) IS NOT NULL
)
SELECT seq, song_id, request_ts, client_id FROM decoded
