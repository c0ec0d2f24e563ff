-- Terms that the statements beside the queries share. See events.py for their meaning.
WITH
document_rows AS (
    SELECT trainNumber, departureDate, version, trainCategory,
        unnest(timeTableRows) AS stop, generate_subscripts(timeTableRows, 1) AS position
    FROM (SELECT DISTINCT * FROM train_documents)
),
valid_dates AS (
    SELECT raw, try_cast(raw AS DATE) AS day
    FROM (SELECT departureDate AS raw FROM train_events
        UNION SELECT departureDate FROM train_documents)
    WHERE length(raw) = 10 AND raw >= '0001' AND strftime(day, '%Y-%m-%d') = raw
),
valid_times AS (
    SELECT raw, try_strptime(raw, '%Y-%m-%dT%H:%M:%S.%gZ') AS instant
    FROM (SELECT scheduledTime AS raw FROM train_events
        UNION SELECT actualTime FROM train_events
        UNION SELECT unnest([stop.scheduledTime, stop.actualTime, stop.liveEstimateTime,
            stop.trainReady.timestamp]) FROM document_rows)
    WHERE raw >= '0001' AND strftime(instant, '%Y-%m-%dT%H:%M:%S.%gZ') = raw
),
typed_rows AS (
    SELECT row_id, file_path, file_path IN (SELECT file_path FROM bronze_log) AS logged,
        d.day AS departure_date, trainNumber AS train_number, trainCategory AS train_category,
        trainType AS train_type, commuterLineID AS commuter_line_id,
        stationShortCode AS station_short_code, type AS event_type,
        trainStopping AS train_stopping, commercialStop AS commercial_stop,
        s.instant AS scheduled_time, a.instant AS actual_time,
        differenceInMinutes AS difference_in_minutes, operatorUICCode AS operator_uic_code,
        operatorShortCode AS operator_short_code, cancelled,
        floor(epoch(s.instant))::BIGINT AS scheduled_second,
        floor(epoch(a.instant))::BIGINT AS actual_second,
        actual_second - scheduled_second AS observed_seconds,
        round(observed_seconds / 60)::BIGINT AS observed_minutes,
        sha256(concat_ws('||', trainNumber, stationShortCode, type, s.instant::VARCHAR)) AS event_nk
    FROM train_events
    LEFT JOIN valid_dates d ON d.raw = departureDate
    LEFT JOIN valid_times s ON s.raw = scheduledTime
    LEFT JOIN valid_times a ON a.raw = actualTime
),
keyed_rows AS (
    SELECT * FROM typed_rows
    WHERE station_short_code IS NOT NULL AND event_type IS NOT NULL AND scheduled_time IS NOT NULL
),
latest_events AS (
    SELECT * FROM keyed_rows
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY train_number, station_short_code, event_type, scheduled_time)
),
run_events AS (
    SELECT *, count(*) OVER (PARTITION BY train_number, departure_date) AS run_length,
        row_number() OVER (PARTITION BY train_number, departure_date
            ORDER BY scheduled_time, event_type, station_short_code) AS place
    FROM latest_events WHERE departure_date IS NOT NULL
),
steps AS (
    SELECT a, b FROM run_events a JOIN run_events b
    ON a.train_number = b.train_number AND a.departure_date = b.departure_date
        AND a.place + 1 = b.place
),
legs AS (
    SELECT a.station_short_code AS from_station, b.station_short_code AS to_station, a, b
    FROM steps
    WHERE a.event_type = 'DEPARTURE' AND b.event_type = 'ARRIVAL' AND from_station <> to_station
),
passenger_calls AS (
    SELECT * FROM latest_events
    WHERE commercial_stop AND cancelled IS NOT TRUE AND departure_date IS NOT NULL
),
station_names AS (
    SELECT stationShortCode AS station_short_code, min(nullif(stationName, '')) AS station_name
    FROM stations GROUP BY ALL
),
-- Every way in which a job cuts the rows into batches, and the silver rows that result.
batched_rows AS (
    SELECT 'whole' AS cut, '' AS batch, * FROM typed_rows
    UNION ALL SELECT 'by file', file_path, * FROM typed_rows
    UNION ALL SELECT 'by log', logged::VARCHAR, * FROM typed_rows
    UNION ALL SELECT 'events', '', * FROM latest_events
    UNION ALL (SELECT 'events by log', logged::VARCHAR, * FROM keyed_rows
        QUALIFY row_id = max(row_id) OVER (
            PARTITION BY logged, train_number, station_short_code, event_type, scheduled_time))
    UNION ALL SELECT 'past watermark', '', * FROM typed_rows
        WHERE departure_date > (SELECT max(latest_data_date) FROM silver_log)
),
silver_rows AS (
    SELECT * REPLACE (
            coalesce(train_stopping, false) AS commercial_stop,
            try_cast(operator_uic_code AS INT) AS operator_uic_code,
            coalesce(try_cast(difference_in_minutes AS INT), try_cast(observed_minutes AS INT),
                try_cast(round_even(avg(observed_seconds) OVER (PARTITION BY cut, batch) / 60, 0)
                    AS INT), 0) AS difference_in_minutes),
        hour(coalesce(actual_time, scheduled_time))::INT AS actual_hour,
        scheduled_time::DATE AS scheduled_date,
        (departure_date BETWEEN DATE '2025-01-01' AND DATE '2025-04-09'
            AND station_short_code || operator_short_code || train_category || train_type
                || commuter_line_id IS NOT NULL) IS TRUE AS matches_strictly
    FROM batched_rows
),
star_rows AS (
    SELECT *,
        dense_rank() OVER (PARTITION BY cut ORDER BY station_short_code NULLS FIRST)::INT
            AS station_id,
        dense_rank() OVER (PARTITION BY cut ORDER BY operator_short_code NULLS FIRST)::INT
            AS operator_id,
        dense_rank() OVER (PARTITION BY cut ORDER BY train_number, train_category NULLS FIRST,
            train_type NULLS FIRST, commuter_line_id NULLS FIRST)::INT AS train_id
    FROM silver_rows
),
stored_members AS (
    SELECT 'station' AS dimension, station_id AS id, [station_short_code] AS natural_key
    FROM stored_stations
    UNION ALL SELECT 'operator', operator_id, [operator_short_code] FROM stored_operators
    UNION ALL SELECT 'train', train_id,
        [train_number::VARCHAR, train_category, train_type, commuter_line_id] FROM stored_trains
    UNION ALL SELECT 'date', date_id, [date::VARCHAR] FROM stored_dates
),
newest_documents AS (
    SELECT *, count(*) OVER run AS versions
    FROM (SELECT DISTINCT * FROM train_documents) JOIN valid_dates ON raw = departureDate
    WINDOW run AS (PARTITION BY trainNumber, departureDate)
    QUALIFY version = max(version) OVER run
),
-- The top-level objects of each body that is one JSON object or an array of them.
response_objects AS (
    SELECT response_id, request_date, objects
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed,
            CASE json_type(parsed) WHEN 'OBJECT' THEN [parsed]
                WHEN 'ARRAY' THEN json_extract(parsed, '$[*]') END AS objects
        FROM train_responses)
    WHERE len(list_filter(objects, lambda item: json_type(item) <> 'OBJECT')) = 0
),
declared_types AS (
    SELECT prefix || unnest(string_split(fields, ' ')) AS path, kinds
    FROM (VALUES
        ('$.', 'trainNumber operatorUICCode version', ['BIGINT', 'UBIGINT']),
        ('$.', 'runningCurrently cancelled', ['BOOLEAN']),
        ('$.', 'departureDate operatorShortCode trainType trainCategory', ['VARCHAR']),
        ('$.', 'commuterLineID timetableType timetableAcceptanceDate', ['VARCHAR']),
        ('$.', 'timeTableRows timeTableRows[].causes', ['ARRAY']),
        ('$.', 'timeTableRows[] timeTableRows[].trainReady timeTableRows[].causes[]', ['OBJECT']),
        ('$.timeTableRows[].', 'differenceInMinutes stationUICCode', ['BIGINT', 'UBIGINT']),
        ('$.timeTableRows[].', 'trainStopping commercialStop cancelled', ['BOOLEAN']),
        ('$.timeTableRows[].', 'unknownDelay unknownTrack', ['BOOLEAN']),
        ('$.timeTableRows[].', 'stationShortCode type scheduledTime actualTime', ['VARCHAR']),
        ('$.timeTableRows[].', 'countryCode commercialTrack stopSector', ['VARCHAR']),
        ('$.timeTableRows[].', 'liveEstimateTime estimateSource', ['VARCHAR']),
        ('$.timeTableRows[].trainReady.', 'source timestamp', ['VARCHAR']),
        ('$.timeTableRows[].trainReady.', 'accepted', ['BOOLEAN']),
        ('$.timeTableRows[].causes[].', 'categoryCode detailedCategoryCode', ['VARCHAR'])
    ) declared(prefix, fields, kinds)
),
accepted_responses AS (
    SELECT * FROM response_objects
    WHERE response_id NOT IN (
        SELECT response_id
        FROM (SELECT response_id, unnest(objects) AS document FROM response_objects),
            json_tree(document) node
        JOIN declared_types d ON d.path = regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g')
        WHERE node.type <> 'NULL' AND NOT list_contains(d.kinds, node.type))
),
landed_responses AS (
    SELECT response_id, request_date, position IS NOT NULL AS has_stop,
        document ->> 'departureDate' AS departureDate,
        (document ->> 'trainNumber')::BIGINT AS trainNumber,
        document ->> 'trainCategory' AS trainCategory,
        document ->> 'trainType' AS trainType,
        document ->> 'commuterLineID' AS commuterLineID,
        stop ->> 'stationShortCode' AS stationShortCode,
        stop ->> 'type' AS type,
        (stop ->> 'trainStopping')::BOOLEAN AS trainStopping,
        (stop ->> 'commercialStop')::BOOLEAN AS commercialStop,
        stop ->> 'scheduledTime' AS scheduledTime,
        stop ->> 'actualTime' AS actualTime,
        (stop ->> 'differenceInMinutes')::BIGINT AS differenceInMinutes,
        (document ->> 'operatorUICCode')::BIGINT AS operatorUICCode,
        document ->> 'operatorShortCode' AS operatorShortCode,
        (stop ->> 'cancelled')::BOOLEAN AS cancelled
    FROM (
        SELECT response_id, request_date,
            json_merge_patch(document, '{"timeTableRows": null}') AS document,
            unnest(stops) AS stop, generate_subscripts(stops, 1) AS position, unnest([1])
        FROM (
            SELECT *, json_extract(document, '$.timeTableRows[*]') AS stops
            FROM (SELECT response_id, request_date, unnest(objects) AS document
                FROM accepted_responses)))
),
landed_rows AS (SELECT * EXCLUDE (response_id) FROM landed_responses)
