SELECT level, station_short_code, year, station_name, row_count, mean_delay
FROM (
    SELECT (grouping(station_short_code) + grouping(year))::INT AS level, station_short_code, year,
        count(*) AS row_count, avg(delay) AS mean_delay
    FROM (
        SELECT station_short_code, year(departure_date)::INT AS year,
            coalesce(difference_in_minutes, observed_minutes,
                round_even(avg(observed_seconds) OVER () / 60, 0), 0) AS delay
        FROM typed_rows)
    GROUP BY ROLLUP (station_short_code, year) HAVING row_count > 0)
LEFT JOIN station_names USING (station_short_code)
