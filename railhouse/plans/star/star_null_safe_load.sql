SELECT row_id, event_nk, cancelled, event_type, train_stopping, commercial_stop, scheduled_date,
    scheduled_time, actual_time, difference_in_minutes, actual_hour, station_id, operator_id,
    train_id, coalesce(departure_date - min(departure_date) OVER () + 1, 0)::INT AS date_id
FROM star_rows WHERE cut = 'events'
