WITH columns AS (
    SELECT column_name, column_type = 'BIGINT' AS numeric FROM (DESCRIBE train_events)
    WHERE column_name NOT IN ('row_id', 'file_path')
), counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM train_events)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT column_name,
    ((SELECT count(*) FROM train_events) - coalesce(sum(n), 0))::BIGINT AS null_count,
    count(value) AS distinct_count, first(value ORDER BY number, value) AS min_value,
    last(value ORDER BY number, value) AS max_value,
    first(value ORDER BY n DESC, number, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM (
    SELECT *, CASE WHEN numeric THEN try_cast(value AS BIGINT) END AS number
    FROM columns LEFT JOIN counts USING (column_name))
GROUP BY column_name
