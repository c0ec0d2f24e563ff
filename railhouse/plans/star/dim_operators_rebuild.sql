SELECT *, row_number() OVER (ORDER BY operator_short_code NULLS FIRST)::INT AS operator_id
FROM (SELECT DISTINCT operatorShortCode AS operator_short_code FROM train_events)
