SELECT departure_date, train_number, station_short_code, event_type, scheduled_time, row_id,
    file_path, actual_time, difference_in_minutes
FROM keyed_rows WHERE departure_date IS NOT NULL
QUALIFY file_path = arg_max(file_path, row_id) OVER (PARTITION BY train_number, departure_date)
    AND row_id = max(row_id) OVER (PARTITION BY train_number, departure_date, file_path,
        station_short_code, event_type, scheduled_time)
