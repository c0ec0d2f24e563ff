SELECT DISTINCT * EXCLUDE (row_id, file_path) FROM train_events
WHERE scheduledTime IN (SELECT raw FROM valid_times)
