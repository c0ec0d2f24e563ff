SELECT train_number, station_short_code, event_type, scheduled_time, row_id, actual_time,
    difference_in_minutes, cancelled,
    CASE WHEN NOT bool_or(logged) OVER event THEN 'inserted'
        WHEN bool_and(logged) OVER event THEN 'untouched'
        WHEN logged THEN 'stale' ELSE 'updated' END AS action
FROM keyed_rows
WINDOW event AS (PARTITION BY train_number, station_short_code, event_type, scheduled_time)
QUALIFY row_id = max(row_id) OVER event
