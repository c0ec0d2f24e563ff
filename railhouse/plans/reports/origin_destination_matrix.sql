SELECT d.station_short_code AS origin, a.station_short_code AS destination, count(*) AS rides,
    count(DISTINCT departure_date) AS service_days,
    min(a.scheduled_second - d.scheduled_second) AS fastest_seconds,
    avg(a.scheduled_second - d.scheduled_second) AS mean_seconds,
    avg(a.difference_in_minutes) AS mean_arrival_delay
FROM passenger_calls d JOIN passenger_calls a USING (train_number, departure_date)
WHERE d.event_type = 'DEPARTURE' AND a.event_type = 'ARRIVAL'
    AND a.scheduled_second > d.scheduled_second AND origin <> destination
GROUP BY ALL
