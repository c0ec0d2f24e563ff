SELECT row_id, file_path, cancelled, departure_date, train_number, train_category, train_type,
    commuter_line_id, station_short_code, train_stopping, commercial_stop, event_type,
    scheduled_time, actual_time, difference_in_minutes, operator_uic_code, operator_short_code,
    event_nk, actual_hour
FROM silver_rows WHERE cut = 'by file'
