SELECT *,
    CASE WHEN file_path NOT IN (SELECT file_path FROM landing_files) THEN 'unlisted'
        WHEN log_entries = 0 THEN 'unlogged' WHEN log_entries > 1 THEN 'logged_twice'
        WHEN logged_rows IS DISTINCT FROM found_rows THEN 'count_differs' ELSE 'ok' END AS status
FROM (
    SELECT file_path,
        (SELECT count(*) FROM bronze_log l WHERE l.file_path = p.file_path) AS log_entries,
        (SELECT first(new_rows ORDER BY processed_at DESC, new_rows DESC NULLS LAST)
            FROM bronze_log l WHERE l.file_path = p.file_path) AS logged_rows,
        (SELECT count(*) FROM train_events e WHERE e.file_path = p.file_path) AS found_rows
    FROM (SELECT file_path FROM landing_files UNION SELECT file_path FROM bronze_log
        UNION SELECT file_path FROM train_events) p)
