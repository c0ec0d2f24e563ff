SELECT nullif(stationName, '') AS stationName, nullif(stationShortCode, '') AS stationShortCode
FROM stations
