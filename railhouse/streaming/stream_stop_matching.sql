SELECT DISTINCT train_number, station_short_code,
    date_trunc('second', a.scheduled_time) AS scheduled_arrival,
    date_trunc('second', d.scheduled_time) AS scheduled_departure,
    date_trunc('second', a.actual_time) AS actual_arrival,
    date_trunc('second', d.actual_time) AS actual_departure,
    d.actual_second - a.actual_second AS dwell_seconds
FROM keyed_rows a JOIN keyed_rows d USING (train_number, station_short_code)
WHERE a.event_type = 'ARRIVAL' AND d.event_type = 'DEPARTURE'
    AND a.train_stopping AND d.train_stopping AND dwell_seconds IS NOT NULL
    AND d.scheduled_second BETWEEN a.scheduled_second AND a.scheduled_second + 3600
