WITH RECURSIVE links AS (
    SELECT from_station, to_station FROM legs UNION SELECT to_station, from_station FROM legs
), reach(station_short_code, other) AS (
    SELECT DISTINCT station_short_code, station_short_code FROM latest_events
    UNION
    SELECT station_short_code, to_station FROM reach JOIN links ON other = from_station
)
SELECT station_short_code, min(other) AS component, count(*) AS component_size,
    (SELECT count(*) FROM links WHERE from_station = station_short_code) AS neighbours
FROM reach GROUP BY station_short_code
