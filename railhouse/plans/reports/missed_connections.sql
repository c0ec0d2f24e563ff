SELECT station_short_code, month, count(*) AS connections,
    count(*) FILTER (outcome = 'cancelled') AS cancelled,
    count(*) FILTER (outcome = 'unknown') AS unknown,
    count(*) FILTER (outcome = 'missed') AS missed, count(*) FILTER (outcome = 'made') AS made
FROM (
    SELECT station_short_code, date_trunc('month', a.scheduled_time)::DATE AS month,
        CASE WHEN a.cancelled OR d.cancelled THEN 'cancelled'
            WHEN a.actual_second IS NULL OR d.actual_second IS NULL THEN 'unknown'
            WHEN d.actual_second < a.actual_second + 180 THEN 'missed' ELSE 'made' END AS outcome
    FROM latest_events a JOIN latest_events d USING (station_short_code)
    WHERE a.event_type = 'ARRIVAL' AND d.event_type = 'DEPARTURE'
        AND a.commercial_stop AND d.commercial_stop AND a.train_number <> d.train_number
        AND d.scheduled_second BETWEEN a.scheduled_second + 300 AND a.scheduled_second + 1800
    QUALIFY row_number() OVER (
        PARTITION BY a.row_id ORDER BY d.scheduled_second, d.train_number, d.scheduled_time) = 1)
GROUP BY ALL
