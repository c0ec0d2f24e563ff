SELECT file_path, count(difference_in_minutes) AS given_rows,
    count(known) - given_rows AS computed_rows, count(*) - count(known) AS filled_rows,
    count(*) FILTER (known IS NULL AND cancelled) AS filled_cancelled, fill_value,
    avg(difference_in_minutes) AS mean_given, avg(coalesce(known, fill_value)) AS mean_after
FROM (
    SELECT *, coalesce(difference_in_minutes, observed_minutes) AS known,
        coalesce(round_even(avg(observed_seconds) OVER (PARTITION BY file_path) / 60, 0), 0)::BIGINT
            AS fill_value
    FROM typed_rows)
GROUP BY file_path, fill_value
