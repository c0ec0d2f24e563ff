SELECT file_path, min(departure_date) AS first_date, max(departure_date) AS last_date,
    count(*) AS delivered_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM keyed_rows)) AS keyed_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM latest_events)) AS current_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM latest_events) AND matches_strictly)
        AS matched_rows
FROM silver_rows WHERE cut = 'whole' GROUP BY file_path
