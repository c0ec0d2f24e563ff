SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    (dayofweek(date) + 1)::INT AS weekday, dayname(date) AS weekday_name,
    isodow(date) > 5 AS is_weekend, week(date)::INT AS week_number, quarter(date)::INT AS quarter,
    row_number() OVER (ORDER BY date)::INT AS date_id,
    built + CASE WHEN date <= built THEN 0 WHEN date = built + 1 THEN 1 ELSE 4 END AS added_on
FROM (
    SELECT built,
        unnest(generate_series(DATE '2025-01-01', built + 4, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT greatest(max(latest_data_date), DATE '2025-01-01') AS built FROM silver_log))
