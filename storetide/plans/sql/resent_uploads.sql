SELECT store, file_path, received_at,
    first(file_path) OVER (
        PARTITION BY store, body ORDER BY received_at, file_path
    ) AS original_path
FROM scan_files
WHERE NOT ends_with(file_path, 'metadata') AND body <> ''
QUALIFY file_path <> original_path
