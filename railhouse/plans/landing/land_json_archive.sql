SELECT year(request_date)::INT AS archive_year, * EXCLUDE (request_date, has_stop)
FROM landed_rows
