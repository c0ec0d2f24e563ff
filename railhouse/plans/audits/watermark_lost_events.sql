WITH marks AS (
    SELECT file_path, max(max(departure_date)) OVER (ORDER BY modified_at, file_path
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM landing_files LEFT JOIN typed_rows USING (file_path) GROUP BY file_path, modified_at
), skipped AS (
    SELECT file_path, departure_date,
        CASE WHEN station_short_code || event_type || scheduled_time IS NOT NULL
            THEN (train_number, station_short_code, event_type, scheduled_time) END AS event,
        (departure_date <= watermark) IS TRUE AS is_skipped,
        bool_and(is_skipped) OVER (PARTITION BY event) AS lost
    FROM typed_rows JOIN marks USING (file_path)
    WHERE departure_date IS NOT NULL QUALIFY is_skipped
)
SELECT file_path, watermark, count(departure_date) AS skipped_rows,
    count(DISTINCT event) FILTER (lost) AS lost_events,
    coalesce(watermark - min(departure_date) + 1, 0)::INT AS lookback_days
FROM marks LEFT JOIN skipped USING (file_path) GROUP BY file_path, watermark
