WITH members AS (
    SELECT dimension, new_id, count(*) FILTER (logged) AS stored_rows
    FROM (
        SELECT logged, unnest(['station', 'operator', 'train']) AS dimension,
            unnest([station_id, operator_id, train_id]) AS new_id
        FROM star_rows WHERE cut = 'whole')
    GROUP BY ALL
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY new_id)::INT AS old_id,
    new_id, old_id <> new_id AS moved, stored_rows
FROM members WHERE stored_rows > 0
