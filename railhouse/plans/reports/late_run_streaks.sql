SELECT train_number, min(departure_date) AS first_date, max(departure_date) AS last_date,
    count(*) AS runs, max(delay) AS worst_delay
FROM (
    SELECT *, row_number() OVER (PARTITION BY train_number ORDER BY departure_date)
        - row_number() OVER (PARTITION BY train_number, delay > 5 ORDER BY departure_date) AS island
    FROM (
        SELECT train_number, departure_date, max(difference_in_minutes) AS delay
        FROM run_events GROUP BY ALL HAVING delay IS NOT NULL))
WHERE delay > 5 GROUP BY train_number, island HAVING runs >= 3
