SELECT row_id, lag(row_id) OVER event AS previous_row_id, train_number, station_short_code,
    event_type, scheduled_time,
    lag(actual_time) OVER event AS old_actual_time, actual_time AS new_actual_time,
    lag(difference_in_minutes) OVER event AS old_delay, difference_in_minutes AS new_delay,
    lag(cancelled) OVER event AS old_cancelled, cancelled AS new_cancelled
FROM keyed_rows
WINDOW event AS (
    PARTITION BY train_number, station_short_code, event_type, scheduled_time ORDER BY row_id)
QUALIFY previous_row_id IS NOT NULL AND (old_actual_time IS DISTINCT FROM new_actual_time
    OR old_delay IS DISTINCT FROM new_delay OR old_cancelled IS DISTINCT FROM new_cancelled)
