WITH RECURSIVE late AS (
    SELECT *, min(row_id) OVER (PARTITION BY train_number, departure_date) AS run
    FROM run_events
    WHERE event_type = 'ARRIVAL' AND difference_in_minutes > 5 AND actual_time IS NOT NULL
), links AS (
    SELECT DISTINCT a.run AS one, b.run AS other FROM late a JOIN late b USING (station_short_code)
    WHERE abs(epoch_ms(a.actual_time) - epoch_ms(b.actual_time)) <= 300000
), reach(run, reached) AS (
    SELECT one, other FROM links
    UNION
    SELECT run, other FROM reach JOIN links ON reached = one
)
SELECT first(row_id ORDER BY actual_time, row_id) AS first_row_id,
    first(station_short_code ORDER BY actual_time, row_id) AS first_station,
    min(actual_time) AS first_time, max(actual_time) AS last_time, count(*) AS arrivals,
    count(DISTINCT run) AS runs, count(DISTINCT station_short_code) AS stations,
    max(difference_in_minutes) AS max_delay
FROM late JOIN (SELECT run, min(reached) AS incident FROM reach GROUP BY run) USING (run)
GROUP BY incident
