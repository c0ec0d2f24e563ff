SELECT train_number, departure_date, first(station_short_code ORDER BY place) AS origin,
    last(station_short_code ORDER BY place) AS destination,
    string_agg(station_short_code, '>' ORDER BY place) FILTER (moved) AS route,
    min(scheduled_time) AS scheduled_start, max(scheduled_time) AS scheduled_end,
    first(difference_in_minutes ORDER BY place) AS start_delay,
    last(difference_in_minutes ORDER BY place) AS end_delay,
    max(difference_in_minutes) AS max_delay, count(*) AS events,
    count(*) FILTER (cancelled) AS cancelled_events
FROM (
    SELECT *, station_short_code IS DISTINCT FROM lag(station_short_code) OVER (
        PARTITION BY train_number, departure_date ORDER BY place) AS moved
    FROM run_events)
GROUP BY ALL
