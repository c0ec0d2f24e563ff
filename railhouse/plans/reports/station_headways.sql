SELECT station_short_code, day, count(*) AS departures, min(gap) AS min_gap, max(gap) AS max_gap,
    count(*) FILTER (gap < 120) AS bunched,
    sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
FROM (
    SELECT station_short_code, actual_time::DATE AS day, actual_second - lag(actual_second) OVER (
        PARTITION BY station_short_code, day ORDER BY actual_second) AS gap
    FROM latest_events
    WHERE event_type = 'DEPARTURE' AND commercial_stop AND cancelled IS NOT TRUE
        AND actual_time IS NOT NULL)
GROUP BY ALL HAVING departures >= 2
