SELECT file_path, count(*) AS bronze_rows, count(departure_date) AS silver_rows,
    count(*) FILTER (row_id IN (
        SELECT max(row_id) FROM keyed_rows WHERE departure_date IS NOT NULL
        GROUP BY train_number, station_short_code, event_type, scheduled_time)) AS fact_rows,
    1::BIGINT AS log_entries
FROM typed_rows GROUP BY file_path
