-- with: wide
SELECT series, startTime, count(*) AS n_areas, sum(actual) AS actual, sum(forecast) AS forecast
FROM wide WHERE actual IS NOT NULL AND forecast IS NOT NULL GROUP BY series, startTime
