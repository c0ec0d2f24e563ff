SELECT grouping(operator_short_code, train_category, month, is_weekend)::INT AS level,
    operator_short_code, train_category, month, is_weekend, count(*) AS events,
    count(DISTINCT (train_number, departure_date)) AS runs,
    count(*) FILTER (cancelled) AS cancelled_events, avg(difference_in_minutes) AS mean_delay
FROM (
    SELECT *, date_trunc('month', departure_date)::DATE AS month,
        isodow(departure_date) > 5 AS is_weekend
    FROM latest_events WHERE departure_date IS NOT NULL)
GROUP BY CUBE (operator_short_code, train_category, month, is_weekend) HAVING count(*) > 0
