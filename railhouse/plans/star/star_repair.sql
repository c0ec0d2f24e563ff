WITH usable AS (
    SELECT dimension, id, min(id) OVER (PARTITION BY dimension, natural_key) AS survivor, natural_key
    FROM (SELECT * FROM (SELECT DISTINCT * FROM stored_members WHERE id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY dimension, id) = 1)
),
judged AS (
    SELECT fact_id, [s.survivor, o.survivor, t.survivor, d.survivor] AS ids, s.natural_key[1] AS code,
        CASE WHEN fact_id < max(fact_id) OVER (PARTITION BY event_nk) THEN 'superseded'
            WHEN list_count(ids) < 4 THEN 'quarantined'
            WHEN ids <> [station_id, operator_id, train_id, date_id] THEN 'repointed'
            ELSE 'kept' END AS action,
        action IN ('repointed', 'kept') AS stays
    FROM stored_fact
    LEFT JOIN usable s ON s.dimension = 'station' AND s.id = station_id
    LEFT JOIN usable o ON o.dimension = 'operator' AND o.id = operator_id
    LEFT JOIN usable t ON t.dimension = 'train' AND t.id = train_id
    LEFT JOIN usable d ON d.dimension = 'date' AND d.id = date_id
)
SELECT fact_id, action, if(stays, ids[1], NULL) AS station_id, if(stays, ids[2], NULL) AS operator_id,
    if(stays, ids[3], NULL) AS train_id, if(stays, ids[4], NULL) AS date_id,
    if(stays, coalesce(
        (SELECT min(nullif(stationName, '')) FROM stations WHERE stationShortCode = code),
        (SELECT min(nullif(stationName, '')) FROM stored_stations
            WHERE station_short_code IS NOT DISTINCT FROM code)), NULL) AS station_name
FROM judged
