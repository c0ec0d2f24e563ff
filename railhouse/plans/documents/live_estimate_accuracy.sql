SELECT estimate_source, train_category, count(*) AS estimates, avg(error) AS mean_error,
    avg(abs(error)) AS mean_abs_error, count(*) FILTER (abs(error) <= 60) AS within_minute
FROM (
    SELECT early.stop.estimateSource AS estimate_source, early.trainCategory AS train_category,
        floor(epoch(e.instant)) - floor(epoch(a.instant)) AS error
    FROM newest_documents
    JOIN document_rows final USING (trainNumber, departureDate, version)
    JOIN document_rows early USING (trainNumber, departureDate, position)
    JOIN valid_times e ON e.raw = early.stop.liveEstimateTime
    JOIN valid_times a ON a.raw = final.stop.actualTime
    WHERE early.version < final.version AND early.stop.type = final.stop.type
        AND early.stop.stationShortCode = final.stop.stationShortCode)
GROUP BY ALL
