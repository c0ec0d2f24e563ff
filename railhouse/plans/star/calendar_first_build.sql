SELECT date::DATE AS date, year(date)::INT AS year, month(date)::INT AS month,
    day(date)::INT AS day, (dayofweek(date) + 1)::INT AS weekday, dayname(date) AS weekday_name,
    isodow(date) > 5 AS is_weekend, week(date)::INT AS week_number, quarter(date)::INT AS quarter,
    row_number() OVER (ORDER BY date)::INT AS date_id
FROM generate_series(DATE '2025-01-01', DATE '2025-04-09', INTERVAL 1 DAY) days(date)
