SELECT from_station, to_station, n AS legs, sxy / sxx AS slope, (y - slope * x) / n AS intercept,
    sxy / sxx * (sxy / nullif(syy, 0)) AS r_squared
FROM (
    SELECT from_station, to_station, count(*) AS n, sum(dx) AS x, sum(dy) AS y,
        n * sum(dx * dx) - x * x AS sxx, n * sum(dx * dy) - x * y AS sxy,
        n * sum(dy * dy) - y * y AS syy
    FROM (SELECT *, a.difference_in_minutes::HUGEINT AS dx, b.difference_in_minutes::HUGEINT AS dy
        FROM legs)
    WHERE dx + dy IS NOT NULL GROUP BY from_station, to_station)
WHERE sxx > 0
