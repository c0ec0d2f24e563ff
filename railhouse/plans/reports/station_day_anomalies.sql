SELECT *, (delay_minutes - median_minutes) / greatest(mad, 1) AS score
FROM (
    SELECT *, median(abs(delay_minutes - median_minutes)) OVER (
        PARTITION BY station_short_code) AS mad
    FROM (
        SELECT station_short_code, departure_date,
            sum(greatest(difference_in_minutes, 0))::BIGINT AS delay_minutes,
            median(delay_minutes) OVER (PARTITION BY station_short_code) AS median_minutes
        FROM run_events WHERE difference_in_minutes IS NOT NULL
        GROUP BY station_short_code, departure_date))
WHERE score > 5
