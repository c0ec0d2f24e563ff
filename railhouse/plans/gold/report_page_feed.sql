WITH figures AS (
    SELECT panel, member, count(*) AS events, count(*) FILTER (cancelled) AS cancelled_events,
        count(*) FILTER (delay > 5) AS late_events, avg(delay) AS mean_delay,
        avg((delay <= 5)::INT) AS punctuality, max(delay) AS max_delay
    FROM (
        SELECT cancelled, if(cancelled, NULL, difference_in_minutes) AS delay,
            unnest(['total', 'month', 'weekday', 'hour', 'station', 'operator', 'category',
                'train_type']) AS panel,
            unnest([NULL, strftime(departure_date, '%Y-%m'), dayname(departure_date),
                lpad(actual_hour::VARCHAR, 2, '0'), station_short_code, operator_short_code,
                train_category, train_type]) AS member
        FROM silver_rows WHERE cut = 'events')
    GROUP BY ALL
)
SELECT panel, member AS label, station_name, figures.* EXCLUDE (panel, member)
FROM figures LEFT JOIN station_names ON panel = 'station' AND member = station_short_code
