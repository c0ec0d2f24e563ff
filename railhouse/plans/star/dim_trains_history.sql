WITH days AS (
    SELECT train_number, departure_date, arg_max(
        struct_pack(train_category, train_type, commuter_line_id, operator_short_code), row_id) AS a
    FROM typed_rows WHERE departure_date IS NOT NULL GROUP BY ALL
), periods AS (
    SELECT train_number, a, min(departure_date) AS valid_from, count(*) AS run_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY train_number ORDER BY departure_date)
            - row_number() OVER (PARTITION BY train_number, a ORDER BY departure_date) AS island
        FROM days)
    GROUP BY train_number, a, island
)
SELECT train_number, row_number() OVER train::INT AS version_no, valid_from,
    lead(valid_from) OVER train AS valid_to, run_days, unnest(a)
FROM periods WINDOW train AS (PARTITION BY train_number ORDER BY valid_from)
