WITH uses AS (
    SELECT unnest(['station', 'operator', 'train', 'date']) AS dimension,
        unnest([station_id, operator_id, train_id, date_id]) AS id
    FROM stored_fact
)
SELECT dimension,
    (SELECT count(*) FROM stored_members m WHERE m.dimension = d.dimension) AS members,
    (SELECT count(*) FROM uses u WHERE u.dimension = d.dimension) AS facts,
    (SELECT count(DISTINCT id) FROM stored_members m ANTI JOIN uses USING (dimension, id)
        WHERE m.dimension = d.dimension) AS unused_ids,
    (SELECT count(*) - count(DISTINCT id) FROM stored_members m
        WHERE m.dimension = d.dimension) AS repeated_ids,
    (SELECT count(*) - count(DISTINCT natural_key) FROM stored_members m
        WHERE m.dimension = d.dimension) AS repeated_keys,
    (SELECT count(*) FROM uses u ANTI JOIN stored_members USING (dimension, id)
        WHERE u.dimension = d.dimension) AS orphan_facts
FROM (SELECT dimension FROM uses UNION SELECT dimension FROM stored_members) d
