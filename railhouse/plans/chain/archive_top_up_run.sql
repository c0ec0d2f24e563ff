WITH landed AS (
    SELECT response_id, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
    FROM (SELECT response_id, if(length(departureDate) = 10 AND departureDate >= '0001'
            AND strftime(try_cast(departureDate AS DATE), '%Y-%m-%d') = departureDate,
        try_cast(departureDate AS DATE), NULL) AS day FROM landed_responses)
    GROUP BY ALL
)
SELECT date_trunc('month', fetched_at)::DATE AS instalment, year(request_date)::INT AS archive_year,
    count(*) AS files,
    count(*) FILTER (response_id NOT IN (SELECT response_id FROM accepted_responses)) AS rejected_files,
    coalesce(sum(row_count), 0)::BIGINT AS landed_rows, coalesce(sum(row_count), 0)::BIGINT AS bronze_rows,
    min(first_date) AS first_date, max(last_date) AS last_date
FROM train_responses LEFT JOIN landed USING (response_id)
GROUP BY instalment, archive_year
