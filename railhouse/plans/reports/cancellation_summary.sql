SELECT date_trunc('week', departure_date)::DATE AS week_start, operator_short_code,
    count(*) AS runs, count(*) FILTER (cancelled_events = run_length) AS fully_cancelled,
    count(*) FILTER (cancelled_events BETWEEN 1 AND run_length - 1) AS partly_cancelled,
    sum(lost)::BIGINT AS lost_departures
FROM (
    SELECT train_number, departure_date, run_length,
        first(operator_short_code ORDER BY place) AS operator_short_code,
        count(*) FILTER (cancelled) AS cancelled_events,
        count(*) FILTER (cancelled AND commercial_stop AND event_type = 'DEPARTURE') AS lost
    FROM run_events GROUP BY ALL)
GROUP BY ALL
