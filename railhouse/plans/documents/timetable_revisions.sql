WITH versions AS (
    SELECT *, lag(version) OVER (PARTITION BY trainNumber, departureDate ORDER BY version)
        AS previous_version
    FROM (SELECT DISTINCT trainNumber, departureDate, version FROM train_documents)
    JOIN valid_dates ON raw = departureDate
    QUALIFY previous_version IS NOT NULL
),
compared AS (
    SELECT v.trainNumber, v.day, v.version, v.previous_version,
        bool_or(r.version = v.version) AS listed,
        bool_or(r.version < v.version) AS was_listed,
        bool_or(r.version = v.version AND r.stop.cancelled IS TRUE) AS cancelled,
        bool_or(r.version < v.version AND r.stop.cancelled IS TRUE) AS was_cancelled,
        bool_or(r.version = v.version AND t.instant IS NOT NULL) AS observed,
        bool_or(r.version < v.version AND t.instant IS NOT NULL) AS was_observed
    FROM versions v
    LEFT JOIN document_rows r ON r.trainNumber = v.trainNumber AND r.departureDate = v.departureDate
        AND r.version IN (v.version, v.previous_version)
    LEFT JOIN valid_times t ON t.raw = r.stop.actualTime
    GROUP BY v.trainNumber, v.day, v.version, v.previous_version,
        r.stop.stationShortCode, r.stop.type, r.stop.scheduledTime
)
SELECT trainNumber AS train_number, day AS departure_date, version, previous_version,
    count(*) FILTER (listed AND NOT was_listed)::INT AS rows_added,
    count(*) FILTER (was_listed AND NOT listed)::INT AS rows_dropped,
    count(*) FILTER (cancelled AND NOT was_cancelled)::INT AS rows_cancelled,
    count(*) FILTER (observed AND NOT was_observed)::INT AS rows_observed
FROM compared GROUP BY ALL
