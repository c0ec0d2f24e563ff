SELECT *, (
    SELECT min(stationShortCode) FROM stations
    WHERE upper(nfc_normalize(trim(stationShortCode, ' ')))
        = upper(nfc_normalize(trim(station_short_code, ' ')))) AS suggested_code
FROM (
    SELECT station_short_code, count(*) AS row_count, min(departure_date) AS first_date,
        max(departure_date) AS last_date
    FROM typed_rows ANTI JOIN stations ON stationShortCode = station_short_code
    WHERE station_short_code IS NOT NULL GROUP BY ALL)
