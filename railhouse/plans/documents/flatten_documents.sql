SELECT trainNumber AS train_number, d.day AS departure_date, version, cancelled AS train_cancelled,
    position::INT AS position, stop.stationShortCode AS station_short_code, stop.type AS event_type,
    stop.commercialTrack AS commercial_track, s.instant AS scheduled_time,
    stop.cancelled AS row_cancelled, stop.trainReady.source AS ready_source,
    r.instant AS ready_time, coalesce(len(stop.causes), 0)::INT AS cause_count
FROM (
    SELECT trainNumber, departureDate, version, cancelled, unnest(timeTableRows) AS stop,
        generate_subscripts(timeTableRows, 1) AS position, unnest([1])
    FROM train_documents)
LEFT JOIN valid_dates d ON d.raw = departureDate
LEFT JOIN valid_times s ON s.raw = stop.scheduledTime
LEFT JOIN valid_times r ON r.raw = stop.trainReady.timestamp
