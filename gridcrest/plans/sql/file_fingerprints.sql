SELECT feed, file_path, strlen(file_text) AS size_bytes, sha256(file_text) AS sha256, file_text = '' AS is_empty
FROM landed_files
