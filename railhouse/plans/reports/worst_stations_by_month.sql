SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY delay_minutes DESC, station_short_code)::INT
        AS rank,
    station_short_code, station_name, arrivals, delay_minutes,
    delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY month), 0) AS month_share
FROM (
    SELECT date_trunc('month', departure_date)::DATE AS month, station_short_code,
        count(*) AS arrivals, sum(greatest(difference_in_minutes, 0))::BIGINT AS delay_minutes
    FROM run_events WHERE event_type = 'ARRIVAL' AND difference_in_minutes IS NOT NULL GROUP BY ALL)
LEFT JOIN station_names USING (station_short_code)
QUALIFY rank <= 10
