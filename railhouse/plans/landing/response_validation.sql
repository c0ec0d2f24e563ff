WITH trains AS (
    SELECT response_id, count(*) AS documents,
        sum(json_array_length(document -> 'timeTableRows')) AS timetable_rows
    FROM (SELECT response_id, unnest(objects) AS document FROM accepted_responses)
    WHERE (document ->> 'trainNumber') IS NOT NULL GROUP BY ALL
)
SELECT response_id, request_date,
    CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'blank'
        WHEN response_id NOT IN (SELECT response_id FROM accepted_responses) THEN 'malformed'
        WHEN trains.documents IS NULL THEN 'no_trains' ELSE 'ok' END AS status,
    coalesce(documents, 0) AS documents, coalesce(timetable_rows, 0)::BIGINT AS timetable_rows,
    CASE WHEN trains.documents IS NOT NULL
        THEN nullif(min(response_id) OVER (PARTITION BY body), response_id) END AS repeat_of
FROM train_responses LEFT JOIN trains USING (response_id)
