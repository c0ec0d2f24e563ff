SELECT trainNumber AS train_number, day AS departure_date, version, versions,
    count(position)::INT AS timetable_rows,
    count(position) FILTER (instant IS NULL AND stop.cancelled IS NOT TRUE)::INT AS open_rows,
    last(stop.stationShortCode ORDER BY position) FILTER (instant IS NOT NULL) AS last_seen_station,
    runningCurrently IS TRUE OR timetable_rows = 0 AS needs_refetch
FROM newest_documents
LEFT JOIN document_rows USING (trainNumber, departureDate, version)
LEFT JOIN valid_times t ON t.raw = stop.actualTime
GROUP BY trainNumber, day, version, versions, runningCurrently
