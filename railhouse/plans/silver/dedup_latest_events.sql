SELECT train_number, station_short_code, event_type, scheduled_time, row_id, departure_date,
    actual_time, difference_in_minutes, cancelled, count(*) OVER event AS deliveries,
    min(row_id) OVER event AS first_row_id
FROM keyed_rows
WINDOW event AS (PARTITION BY train_number, station_short_code, event_type, scheduled_time)
QUALIFY row_id = max(row_id) OVER event
