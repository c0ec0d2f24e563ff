SELECT 'trains_2025_week_14' AS file_name, * EXCLUDE (request_date, has_stop)
FROM landed_rows
WHERE has_stop AND request_date BETWEEN DATE '2025-03-31' AND DATE '2025-04-06'
