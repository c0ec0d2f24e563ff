WITH measured AS (
    SELECT station_short_code, departure_date, (difference_in_minutes <= 5)::INT AS on_time
    FROM run_events WHERE event_type = 'ARRIVAL' AND difference_in_minutes IS NOT NULL
), days AS (
    SELECT station_short_code,
        unnest(generate_series(min(departure_date), max(departure_date), INTERVAL 1 DAY))::DATE
            AS day
    FROM measured GROUP BY station_short_code
)
SELECT d.station_short_code, day, count(*) FILTER (departure_date = day) AS arrivals,
    count(*) FILTER (departure_date > day - 7) AS arrivals_7d, count(on_time) AS arrivals_28d,
    avg(on_time) FILTER (departure_date > day - 7) AS on_time_7d, avg(on_time) AS on_time_28d
FROM days d LEFT JOIN measured m
    ON m.station_short_code = d.station_short_code AND departure_date BETWEEN day - 27 AND day
GROUP BY ALL
