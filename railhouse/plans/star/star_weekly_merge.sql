WITH loads AS (
    SELECT *, if(logged, 1, 2) AS load_no FROM silver_rows WHERE cut = 'by log'
), first_seen AS (
    SELECT *, min(load_no) OVER (PARTITION BY station_short_code) AS station_load,
        min(load_no) OVER (PARTITION BY operator_short_code) AS operator_load,
        min(load_no) OVER (PARTITION BY train_number, train_category, train_type, commuter_line_id)
            AS train_load,
        min(load_no) FILTER (matches_strictly) OVER (PARTITION BY event_nk) AS event_load
    FROM loads
)
SELECT event_nk, cancelled, event_type, train_stopping, commercial_stop, scheduled_date,
    scheduled_time, actual_time, difference_in_minutes, actual_hour,
    dense_rank() OVER (ORDER BY station_load, station_short_code NULLS FIRST)::INT AS station_id,
    dense_rank() OVER (ORDER BY operator_load, operator_short_code NULLS FIRST)::INT AS operator_id,
    dense_rank() OVER (ORDER BY train_load, train_number, train_category NULLS FIRST,
        train_type NULLS FIRST, commuter_line_id NULLS FIRST)::INT AS train_id,
    (departure_date - DATE '2024-12-31')::INT AS date_id,
    load_no, station_short_code, operator_short_code, train_number
FROM first_seen QUALIFY matches_strictly AND load_no = event_load
