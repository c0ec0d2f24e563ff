SELECT train_number, departure_date, station_short_code AS last_station, event_type AS last_type,
    actual_time AS last_time, difference_in_minutes AS current_delay,
    max(difference_in_minutes) OVER run AS worst_delay, count(*) OVER run AS reports
FROM typed_rows
WHERE station_short_code IS NOT NULL AND departure_date IS NOT NULL AND actual_time IS NOT NULL
WINDOW run AS (PARTITION BY train_number, departure_date)
QUALIFY row_number() OVER (run ORDER BY actual_time DESC, row_id DESC) = 1
