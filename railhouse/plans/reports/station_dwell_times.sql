SELECT a.station_short_code, a.train_category, count(*) AS stops,
    avg(planned) AS mean_planned_seconds, median(actual) AS median_actual_seconds,
    count(*) FILTER (actual - planned > 30) AS overruns
FROM (
    SELECT *, b.scheduled_second - a.scheduled_second AS planned,
        b.actual_second - a.actual_second AS actual
    FROM steps)
WHERE a.event_type = 'ARRIVAL' AND a.train_stopping AND b.event_type = 'DEPARTURE'
    AND a.station_short_code = b.station_short_code AND actual IS NOT NULL
GROUP BY ALL
