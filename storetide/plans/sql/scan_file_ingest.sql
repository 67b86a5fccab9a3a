WITH lines AS (SELECT * EXCLUDE (received_at) FROM upload_lines WHERE mac IS DISTINCT FROM 'mac')
SELECT * FROM lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_path, store, status FROM lines WHERE status <> 'ok'
