WITH weeks AS (
    SELECT commuter_line_id, date_trunc('week', departure_date)::DATE AS monday,
        count(DISTINCT (train_number, departure_date)) AS runs,
        avg(difference_in_minutes) AS mean_delay
    FROM run_events WHERE commuter_line_id <> '' GROUP BY ALL
)
SELECT w.commuter_line_id, isoyear(w.monday)::INT AS iso_year, week(w.monday)::INT AS iso_week,
    w.runs, w.mean_delay, p.runs AS previous_runs, p.mean_delay AS previous_mean_delay
FROM weeks w
LEFT JOIN weeks p ON p.commuter_line_id = w.commuter_line_id AND p.monday = w.monday - 7
