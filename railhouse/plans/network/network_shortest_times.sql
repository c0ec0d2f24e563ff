WITH RECURSIVE costs AS (
    SELECT from_station, to_station, min(b.scheduled_second - a.scheduled_second) AS cost
    FROM legs GROUP BY ALL
), busiest AS (
    SELECT station_short_code AS source FROM latest_events
    GROUP BY ALL ORDER BY count(*) DESC, source LIMIT 1
), walks(station_short_code, source, seconds, sections) AS (
    SELECT source, source, 0::BIGINT, 0 FROM busiest
    UNION ALL
    SELECT to_station, source, min(seconds + cost), sections + 1
    FROM walks JOIN costs ON station_short_code = from_station
    WHERE sections < (SELECT count(DISTINCT to_station) FROM costs)
    GROUP BY to_station, source, sections
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY station_short_code ORDER BY seconds, sections) = 1
