WITH days AS (
    SELECT train_number, departure_date,
        struct_pack(train_category, train_type, commuter_line_id, operator_short_code) AS described
    FROM typed_rows WHERE departure_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY train_number, departure_date)
),
periods AS (
    SELECT train_number,
        row_number() OVER (PARTITION BY train_number ORDER BY departure_date)::INT AS version_no,
        departure_date AS valid_from, described.*
    FROM (SELECT * FROM days QUALIFY described IS DISTINCT FROM
        lag(described) OVER (PARTITION BY train_number ORDER BY departure_date))
),
figures AS (
    SELECT p.train_number, version_no, count(*) AS events,
        count(*) FILTER (difference_in_minutes > 5) AS late_events,
        avg(difference_in_minutes) AS mean_delay
    FROM run_events e ASOF JOIN periods p
        ON e.train_number = p.train_number AND e.departure_date >= p.valid_from
    GROUP BY ALL
)
SELECT periods.*, coalesce(events, 0) AS events, coalesce(late_events, 0) AS late_events, mean_delay,
    mean_delay - lag(mean_delay) OVER (PARTITION BY train_number ORDER BY version_no) AS delay_change
FROM periods LEFT JOIN figures USING (train_number, version_no)
