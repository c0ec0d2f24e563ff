WITH gains AS (
    SELECT trainNumber, day, stop.causes,
        greatest(stop.differenceInMinutes - lag(stop.differenceInMinutes, 1, 0) OVER (
            PARTITION BY trainNumber, day ORDER BY position), 0) AS gain
    FROM newest_documents JOIN document_rows USING (trainNumber, departureDate, version)
)
SELECT month, cause.categoryCode AS category_code, count(*) AS mentions,
    count(DISTINCT (trainNumber, day)) AS runs, sum(gain / len(causes)) AS minutes,
    rank() OVER (PARTITION BY month ORDER BY count(*) DESC)::INT AS rank
FROM (SELECT *, date_trunc('month', day)::DATE AS month, unnest(causes) AS cause FROM gains)
GROUP BY month, category_code
