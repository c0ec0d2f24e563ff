WITH tops AS (
    SELECT response_id, request_date, unnest(objects) AS object FROM response_objects
), all_objects AS (
    SELECT *, count(*) OVER (PARTITION BY level) AS total
    FROM (
        SELECT 'document' AS level, * FROM tops
        UNION ALL
        SELECT 'row', response_id, request_date, unnest(json_extract(object, '$.timeTableRows[*]'))
        FROM tops)
    WHERE json_type(object) = 'OBJECT'
)
SELECT level, member.key AS field, count(*) AS objects,
    count(*) FILTER (member.type = 'NULL') AS null_values,
    count(DISTINCT response_id) AS responses, min(request_date) AS first_date,
    count(*) / any_value(total) AS share
FROM all_objects, json_each(object) member GROUP BY ALL
