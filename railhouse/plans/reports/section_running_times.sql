SELECT from_station, to_station, count(*) AS legs, avg(planned) AS mean_planned_seconds,
    avg(actual) AS mean_actual_seconds, max(actual - planned) AS max_loss_seconds,
    count(*) FILTER (actual - planned > 60) AS slow_legs
FROM (
    SELECT *, b.scheduled_second - a.scheduled_second AS planned,
        b.actual_second - a.actual_second AS actual
    FROM legs)
WHERE actual IS NOT NULL AND a.cancelled IS NOT TRUE AND b.cancelled IS NOT TRUE GROUP BY ALL
