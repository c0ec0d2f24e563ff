SELECT train_category, hour(moment)::INT AS local_hour, count(*) AS events,
    avg(delay) FILTER (isodow(moment) = 1) AS mon, avg(delay) FILTER (isodow(moment) = 2) AS tue,
    avg(delay) FILTER (isodow(moment) = 3) AS wed, avg(delay) FILTER (isodow(moment) = 4) AS thu,
    avg(delay) FILTER (isodow(moment) = 5) AS fri, avg(delay) FILTER (isodow(moment) = 6) AS sat,
    avg(delay) FILTER (isodow(moment) = 7) AS sun
FROM (
    SELECT train_category, difference_in_minutes AS delay,
        timezone('Europe/Helsinki',
            timezone('UTC', coalesce(actual_time, scheduled_time))) AS moment
    FROM latest_events WHERE difference_in_minutes IS NOT NULL)
GROUP BY ALL
