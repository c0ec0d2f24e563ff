SELECT station_short_code, event_type, len(delays) AS events, delays[1] AS min_delay,
    delays[(events * 50 + 99) // 100] AS p50, delays[(events * 90 + 99) // 100] AS p90,
    delays[(events * 99 + 99) // 100] AS p99, delays[-1] AS max_delay
FROM (
    SELECT station_short_code, event_type, list_sort(list(difference_in_minutes)) AS delays
    FROM latest_events WHERE difference_in_minutes IS NOT NULL GROUP BY ALL)
