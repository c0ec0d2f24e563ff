SELECT station_short_code,
    row_number() OVER (ORDER BY station_short_code NULLS FIRST)::INT AS station_id,
    station_name AS stationName
FROM (SELECT DISTINCT stationShortCode AS station_short_code FROM train_events)
LEFT JOIN station_names USING (station_short_code)
