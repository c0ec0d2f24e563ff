WITH spans AS (
    SELECT operator_short_code, min(scheduled_second) AS starts, max(scheduled_second) AS ends
    FROM run_events WHERE cancelled IS NOT TRUE AND operator_short_code IS NOT NULL
    GROUP BY operator_short_code, train_number, departure_date HAVING starts < ends
), pieces AS (
    SELECT *, unnest(generate_series(
        floor(starts / 86400)::BIGINT, floor((ends - 1) / 86400)::BIGINT)) AS day_no
    FROM spans
), instants AS (
    SELECT operator_short_code, day_no, second, count(*) AS trains,
        count(*) FILTER (starts <= second AND second < ends) AS under_way
    FROM (SELECT DISTINCT operator_short_code, day_no, greatest(starts, day_no * 86400) AS second
        FROM pieces)
    JOIN pieces USING (operator_short_code, day_no) GROUP BY ALL
)
SELECT operator_short_code, DATE '1970-01-01' + day_no::INT AS day, trains,
    max(under_way) AS peak_trains,
    make_timestamp(first(second ORDER BY under_way DESC, second) * 1000000) AS peak_time
FROM instants GROUP BY ALL
