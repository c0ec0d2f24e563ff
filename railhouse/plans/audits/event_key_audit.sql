SELECT event_nk, count(*) AS row_count, count(DISTINCT e.file_path) AS files,
    count(DISTINCT (departureDate, trainNumber, trainCategory, trainType, commuterLineID,
        stationShortCode, type, trainStopping, commercialStop, scheduledTime, actualTime,
        differenceInMinutes, operatorUICCode, operatorShortCode, e.cancelled)) AS variants,
    CASE WHEN count(
        DISTINCT (departureDate, trainNumber, stationShortCode, type, scheduledTime)) > 1
        THEN 'collision' WHEN variants > 1 THEN 'revision' ELSE 'copy' END AS kind
FROM train_events e JOIN typed_rows USING (row_id)
GROUP BY event_nk HAVING row_count > 1
