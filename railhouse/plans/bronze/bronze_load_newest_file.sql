SELECT * FROM train_events
WHERE file_path = (SELECT file_path FROM landing_files ORDER BY modified_at DESC, file_path LIMIT 1)
    AND file_path IS DISTINCT FROM (
        SELECT file_path FROM bronze_log ORDER BY processed_at DESC, file_path LIMIT 1)
