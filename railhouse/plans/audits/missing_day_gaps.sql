WITH served AS (
    SELECT DISTINCT operator_short_code, departure_date AS day FROM typed_rows
    WHERE operator_short_code IS NOT NULL AND departure_date IS NOT NULL
), gaps AS (
    SELECT operator_short_code, day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY operator_short_code ORDER BY day) - 1 AS gap_end,
        (gap_end - gap_start + 1)::INT AS missing_days
    FROM served
)
SELECT *, (missing_days - (
    SELECT count(DISTINCT day) FROM served WHERE day BETWEEN gap_start AND gap_end
))::INT AS feed_missing_days
FROM gaps WHERE missing_days > 0
