SELECT station_short_code, min(actual_time) AS first_time, max(actual_time) AS last_time,
    count(DISTINCT train_number) AS trains, max(difference_in_minutes) AS max_delay
FROM (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY station_short_code ORDER BY actual_time) AS episode
    FROM (
        SELECT *, actual_time - INTERVAL 30 MINUTE > lag(actual_time) OVER (
            PARTITION BY station_short_code ORDER BY actual_time) AS opens
        FROM typed_rows
        WHERE station_short_code IS NOT NULL AND actual_time IS NOT NULL
            AND difference_in_minutes >= 10))
GROUP BY station_short_code, episode
