SELECT row_id, e.file_path,
    list_filter([
        if(departure_date IS NULL, 'bad_date', NULL),
        if(coalesce(stationShortCode, '') = '', 'no_station', NULL),
        if(type IN ('ARRIVAL', 'DEPARTURE'), NULL, 'bad_type'),
        if(scheduled_time IS NULL, 'bad_scheduled', NULL),
        if(actualTime IS NOT NULL AND actual_time IS NULL, 'bad_actual', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons,
    departureDate, stationShortCode, type, scheduledTime, actualTime
FROM train_events e JOIN typed_rows USING (row_id) WHERE len(reasons) > 0
