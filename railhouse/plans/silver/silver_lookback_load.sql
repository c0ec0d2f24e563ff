SELECT row_id, departure_date, train_number, station_short_code, event_type, scheduled_time,
    actual_time, (departure_date <= watermark) IS TRUE AS is_late
FROM typed_rows, (SELECT max(latest_data_date) AS watermark FROM silver_log)
WHERE departure_date IS NOT NULL AND (departure_date > watermark - 7) IS NOT FALSE
    AND NOT (logged AND is_late)
