SELECT file_path, rule, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
    failed_rows / checked_rows AS failed_share
FROM (
    SELECT *, station_short_code IN (SELECT stationShortCode FROM stations) AS registered
    FROM typed_rows
), LATERAL (VALUES
    ('no_actual', cancelled IS NOT TRUE AND actual_time IS NULL),
    ('unknown_station', registered IS NOT TRUE),
    ('no_operator', coalesce(operator_short_code, '') = ''),
    ('delay_mismatch', abs(difference_in_minutes::HUGEINT * 60 - observed_seconds) > 60),
    ('extreme_delay', difference_in_minutes NOT BETWEEN -720 AND 720),
    ('stop_conflict', commercial_stop AND train_stopping IS NOT TRUE)
) rules(rule, fails)
GROUP BY file_path, rule
