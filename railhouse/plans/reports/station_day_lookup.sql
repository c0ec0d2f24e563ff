SELECT train_number, event_type, scheduled_time, actual_time, difference_in_minutes, cancelled,
    train_category, operator_short_code
FROM latest_events WHERE station_short_code = 'OND' AND departure_date = DATE '2025-03-14'
