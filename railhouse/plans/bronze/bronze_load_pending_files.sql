SELECT file_path, row_number() OVER (ORDER BY modified_at, file_path)::INT AS load_order,
    if(count(row_id) > 0, 'loaded', 'empty') AS status, count(row_id) AS new_rows,
    min(departure_date) AS first_date, max(departure_date) AS last_date
FROM landing_files LEFT JOIN typed_rows USING (file_path)
WHERE file_path NOT IN (SELECT file_path FROM bronze_log)
GROUP BY file_path, modified_at
