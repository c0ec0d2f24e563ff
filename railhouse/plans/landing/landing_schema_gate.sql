WITH expected AS (
    SELECT list(column_name) AS names FROM (DESCRIBE train_events)
    WHERE column_name NOT IN ('row_id', 'file_path')
), compared AS (
    SELECT file_path, list_distinct(coalesce(column_names, [])) AS declared,
        list_sort(list_filter(names, lambda n: NOT list_contains(declared, n))) AS missing_columns,
        list_sort(list_filter(declared, lambda n: NOT list_contains(names, n))) AS extra_columns,
        (SELECT count(*) FROM train_events e WHERE e.file_path = f.file_path) AS row_count
    FROM landing_files f, expected
)
SELECT file_path,
    CASE WHEN row_count = 0 THEN 'empty'
        WHEN len(missing_columns) + len(extra_columns) > 0 THEN 'mismatch' ELSE 'ok' END AS status,
    missing_columns, extra_columns, row_count
FROM compared
