WITH RECURSIVE busiest AS (
    SELECT station_short_code AS source FROM passenger_calls
    GROUP BY ALL ORDER BY count(*) DESC, source LIMIT 1
), rides AS (
    SELECT departure_date, d.station_short_code AS origin, d.scheduled_time AS leaves,
        a.station_short_code AS destination, a.scheduled_time AS arrives
    FROM passenger_calls d JOIN passenger_calls a USING (train_number, departure_date)
    WHERE d.event_type = 'DEPARTURE' AND a.event_type = 'ARRIVAL' AND arrives > leaves
), journeys(departure_date, station_short_code, source, arrival) AS (
    SELECT departure_date, destination, source, arrives FROM rides JOIN busiest ON origin = source
    WHERE leaves >= departure_date + INTERVAL 4 HOUR
    UNION
    SELECT departure_date, destination, source, arrives
    FROM journeys JOIN rides USING (departure_date)
    WHERE origin = station_short_code AND leaves >= arrival + INTERVAL 180 SECOND
)
SELECT departure_date, station_short_code, source, min(arrival) AS arrival_time
FROM journeys WHERE station_short_code <> source GROUP BY ALL
