SELECT event_nk, cancelled, event_type, train_stopping, commercial_stop, scheduled_date,
    scheduled_time, actual_time, difference_in_minutes, actual_hour, station_id, operator_id,
    train_id, (departure_date - DATE '2024-12-31')::INT AS date_id
FROM star_rows WHERE cut = 'whole' AND matches_strictly
