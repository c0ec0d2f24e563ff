SELECT row_id, train_number, departure_date, failed[1] AS first_failure,
    len(failed)::INT AS failures
FROM (
    SELECT *, list_filter([
        if(train_category || train_type || commuter_line_id IS NULL, 'train', NULL),
        if(operator_short_code IS NULL, 'operator', NULL),
        if(station_short_code IS NULL, 'station', NULL),
        if(departure_date BETWEEN DATE '2025-01-01' AND DATE '2025-04-09', NULL, 'date')
    ], lambda name: name IS NOT NULL) AS failed
    FROM typed_rows)
WHERE failures > 0
