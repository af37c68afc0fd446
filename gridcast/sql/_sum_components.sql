-- with: fuel_parsed
SELECT area_id, publishTime, startTime, coalesce(sum(generation), 0.0) AS value, count(*) AS n_rows
FROM fuel_parsed
WHERE area_id IS NOT NULL AND publishTime IS NOT NULL AND startTime IS NOT NULL
GROUP BY area_id, publishTime, startTime
