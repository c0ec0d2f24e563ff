WITH facts AS (
    SELECT run_no, silver_rows.* FROM silver_rows JOIN (VALUES (1), (2)) runs(run_no)
        ON cut = 'events by log' AND (logged OR run_no = 2)
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY run_no, train_number, station_short_code, event_type, scheduled_time)
),
bars AS (
    SELECT run_no, cancelled, if(cancelled, NULL, difference_in_minutes) AS delay,
        unnest(['total', 'month', 'weekday', 'hour', 'station', 'operator', 'category',
            'train_type']) AS panel,
        unnest([NULL, strftime(departure_date, '%Y-%m'), dayname(departure_date),
            lpad(actual_hour::VARCHAR, 2, '0'), station_short_code, operator_short_code,
            train_category, train_type]) AS label
    FROM facts
)
SELECT run_no, panel, label, station_name, count(*) AS events,
    count(*) FILTER (cancelled) AS cancelled_events, count(*) FILTER (delay > 5) AS late_events,
    avg(delay) AS mean_delay
FROM bars LEFT JOIN station_names ON panel = 'station' AND label = station_short_code
GROUP BY ALL
