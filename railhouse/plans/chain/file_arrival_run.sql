WITH runs AS (
    SELECT file_path, row_number() OVER arrival::INT AS run_no, count(row_id) AS bronze_rows,
        greatest(max(max(departure_date)) OVER arrival, DATE '2023-12-31') AS watermark
    FROM landing_files LEFT JOIN typed_rows USING (file_path)
    GROUP BY file_path, modified_at WINDOW arrival AS (ORDER BY modified_at, file_path)
), taken AS (
    SELECT file_path, matches_strictly
        AND run_no = min(run_no) FILTER (matches_strictly) OVER (PARTITION BY event_nk) AS in_fact
    FROM silver_rows
    JOIN (SELECT *, lag(watermark, 1, DATE '2023-12-31') OVER (ORDER BY run_no) AS met FROM runs)
        USING (file_path)
    WHERE cut = 'by file' AND departure_date > met
)
SELECT file_path, run_no, bronze_rows, count(taken.file_path) AS silver_rows, watermark,
    count(*) FILTER (in_fact) AS fact_rows
FROM runs LEFT JOIN taken USING (file_path) GROUP BY ALL
