SELECT date_trunc('month', departure_date)::DATE AS month, operator_short_code, train_category,
    count(*) AS runs, count(delay) AS measured_runs, count(*) FILTER (delay <= 5) AS on_time_runs,
    avg((delay <= 5)::INT) AS punctuality, avg(delay) AS mean_delay
FROM (
    SELECT *, if(cancelled, NULL, difference_in_minutes) AS delay
    FROM run_events WHERE event_type = 'ARRIVAL'
    QUALIFY place = max(place) OVER (PARTITION BY train_number, departure_date))
GROUP BY ALL
