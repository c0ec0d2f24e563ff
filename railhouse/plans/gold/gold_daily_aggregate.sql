SELECT departure_date, station_short_code, operator_short_code, train_category, event_type,
    count(*) AS events, count(*) FILTER (cancelled) AS cancelled_events,
    count(difference_in_minutes) AS measured_events,
    count(*) FILTER (difference_in_minutes > 5) AS late_events,
    coalesce(sum(difference_in_minutes), 0)::BIGINT AS delay_sum,
    max(difference_in_minutes) AS delay_max
FROM latest_events WHERE departure_date IS NOT NULL GROUP BY ALL
