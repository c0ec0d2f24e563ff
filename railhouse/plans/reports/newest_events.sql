SELECT row_number() OVER (ORDER BY scheduled_time DESC, row_id DESC)::INT AS rank, row_id,
    file_path, train_number, station_short_code, event_type, scheduled_time, actual_time
FROM latest_events QUALIFY rank <= 10
