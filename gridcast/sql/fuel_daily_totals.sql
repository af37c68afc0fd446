-- with: fuel_parsed
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY area_id, fuelType, startTime
        ORDER BY (publishTime IS NULL) DESC, publishTime DESC, (generation IS NOT NULL) DESC,
                 generation DESC) AS rn
    FROM fuel_parsed WHERE startTime IS NOT NULL)
  WHERE rn = 1)
SELECT area_id, fuelType, CAST(startTime AS DATE) AS day, count(*) AS n_periods,
       sum(generation) AS total_generation, avg(generation) AS mean_generation
FROM latest GROUP BY ALL
