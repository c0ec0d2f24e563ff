SELECT request_date, count(*) AS responses,
    count(*) FILTER (response_id NOT IN (SELECT response_id FROM accepted_responses)) AS rejected,
    coalesce(any_value(landed), 0) AS landed_rows, coalesce(any_value(numbers), 0) AS trains
FROM train_responses
LEFT JOIN (
    SELECT request_date, count(*) AS landed, count(DISTINCT trainNumber) AS numbers
    FROM landed_rows WHERE has_stop GROUP BY ALL) USING (request_date)
GROUP BY request_date
