WITH builds AS (
    SELECT build, station_short_code, scheduled_time::DATE AS scheduled_date, count(*) AS events,
        count(difference_in_minutes) AS measured_events,
        coalesce(sum(difference_in_minutes), 0)::BIGINT AS delay_sum,
        max(difference_in_minutes) AS delay_max
    FROM (
        SELECT 'after' AS build, * FROM latest_events
        UNION ALL
        SELECT 'before', * FROM keyed_rows WHERE logged
        QUALIFY row_id = max(row_id) OVER (
            PARTITION BY train_number, station_short_code, event_type, scheduled_time))
    GROUP BY ALL
)
SELECT a.* EXCLUDE (build),
    CASE WHEN b.events IS NULL THEN 'new'
        WHEN (a.events, a.measured_events, a.delay_sum, a.delay_max)
            IS DISTINCT FROM (b.events, b.measured_events, b.delay_sum, b.delay_max) THEN 'changed'
        ELSE 'same' END AS state
FROM (FROM builds WHERE build = 'after') a
LEFT JOIN (FROM builds WHERE build = 'before') b USING (station_short_code, scheduled_date)
