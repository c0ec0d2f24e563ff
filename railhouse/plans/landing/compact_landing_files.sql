SELECT year(departure_date)::INT AS year, count(*) AS row_count,
    count(DISTINCT departure_date) AS days, min(departure_date) AS first_date,
    max(departure_date) AS last_date, count(DISTINCT train_number) AS trains,
    coalesce(sum(difference_in_minutes), 0)::BIGINT AS delay_sum
FROM typed_rows GROUP BY ALL
