-- Row count of every input table.
SELECT 'listens' AS table_name, count(*) AS row_count FROM listens
UNION ALL SELECT 'listen_lines', count(*) FROM listen_lines
UNION ALL SELECT 'triplet_rows', count(*) FROM triplet_rows
UNION ALL SELECT 'triplet_lines', count(*) FROM triplet_lines
UNION ALL SELECT 'song_vectors', count(*) FROM song_vectors
UNION ALL SELECT 'song_requests', count(*) FROM song_requests
UNION ALL SELECT 'history_log', count(*) FROM history_log
UNION ALL SELECT 'fm_examples', count(*) FROM fm_examples
UNION ALL SELECT 'fm_weights', count(*) FROM fm_weights
UNION ALL SELECT 'seed_songs', count(*) FROM seed_songs
