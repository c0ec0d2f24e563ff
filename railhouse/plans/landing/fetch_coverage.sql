WITH trains AS (
    SELECT request_date, document ->> 'trainNumber' AS train, count(*) AS documents,
        sum(json_array_length(document, '$.timeTableRows')) AS timetable_rows,
        bool_and((document ->> 'runningCurrently')::BOOLEAN IS TRUE) AS under_way,
        max(fetched_at) AS last_seen
    FROM (SELECT request_date, fetched_at, unnest(objects) AS document
        FROM accepted_responses JOIN train_responses USING (response_id, request_date))
    WHERE train IS NOT NULL GROUP BY ALL
),
unmended AS (
    SELECT request_date FROM train_responses r ANTI JOIN accepted_responses USING (response_id)
    WHERE (SELECT bool_and(last_seen > r.fetched_at + INTERVAL 1 HOUR) FROM trains t
        WHERE t.request_date = r.request_date) IS NOT TRUE
),
counted AS (
    SELECT day AS request_date,
        (SELECT count(*) FROM train_responses r WHERE r.request_date = day) AS responses,
        (SELECT count(*) FROM train_responses r ANTI JOIN accepted_responses USING (response_id)
            WHERE r.request_date = day) AS rejected,
        coalesce(sum(t.documents), 0)::BIGINT AS documents,
        coalesce(sum(t.timetable_rows), 0)::BIGINT AS timetable_rows,
        count(*) FILTER (under_way) AS unfinished_trains
    FROM (SELECT unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY))::DATE
        AS day FROM train_responses)
    LEFT JOIN trains t ON t.request_date = day GROUP BY day
)
SELECT *, CASE WHEN responses = 0 THEN 'never_fetched'
    WHEN request_date IN (FROM unmended) THEN 'rejected'
    WHEN documents = 0 THEN 'no_trains' WHEN unfinished_trains > 0 THEN 'unfinished'
    END AS refetch_reason
FROM counted
