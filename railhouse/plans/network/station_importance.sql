WITH RECURSIVE edges AS (
    SELECT from_station, to_station, count(*) AS weight FROM legs GROUP BY ALL
), nodes AS (
    SELECT node, sum(weight)::BIGINT AS outgoing_legs, count(*) OVER () AS n
    FROM (SELECT from_station AS node, weight FROM edges UNION ALL SELECT to_station, 0 FROM edges)
    GROUP BY node
), moves AS (
    SELECT a.node AS giver, b.node AS taker, a.n,
        if(a.outgoing_legs = 0, 1 / a.n, coalesce(weight, 0) / a.outgoing_legs) AS share
    FROM nodes a JOIN nodes b ON true
    LEFT JOIN edges ON from_station = a.node AND to_station = b.node
), scores(node, score, iteration) AS (
    SELECT node, 1 / n, 0 FROM nodes
    UNION ALL
    SELECT taker, 0.15 / n + 0.85 * sum(score * share), iteration + 1
    FROM scores JOIN moves ON node = giver WHERE iteration < 20 GROUP BY taker, n, iteration
)
SELECT node AS station_short_code, score, outgoing_legs
FROM scores JOIN nodes USING (node) WHERE iteration = 20
