SELECT station_short_code, window_start, count(*) AS reports,
    count(*) FILTER (difference_in_minutes > 5) AS late_reports,
    avg(difference_in_minutes) AS mean_delay, max(difference_in_minutes) AS max_delay
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, actual_time) - to_minutes(unnest([0, 30]))
        AS window_start
    FROM typed_rows WHERE station_short_code IS NOT NULL AND actual_time IS NOT NULL)
GROUP BY ALL
