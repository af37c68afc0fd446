-- with: normalize_feed
WITH cand AS (
  SELECT *, CAST(CAST(startTime AS DATE) AS TIMESTAMP) AS midnight, CAST(startTime AS DATE) AS d
  FROM normalize_feed
  WHERE kind = 'forecast' AND publishTime IS NOT NULL AND startTime IS NOT NULL),
tiered AS (
  SELECT *, CASE WHEN publishTime >= midnight - INTERVAL 2 HOUR
                      AND publishTime <= midnight - INTERVAL 1 SECOND THEN 1
                 WHEN publishTime >= midnight - INTERVAL 6 HOUR
                      AND publishTime <= midnight - INTERVAL 1 SECOND THEN 2 END AS tier
  FROM cand),
kept AS (
  SELECT *, min(tier) OVER (PARTITION BY series, area_id, d) AS best_tier
  FROM tiered WHERE tier IS NOT NULL)
SELECT series, area_id, startTime, publishTime, value, CAST(tier AS INTEGER) AS tier FROM (
  SELECT *, row_number() OVER (PARTITION BY series, area_id, startTime
                               ORDER BY publishTime DESC, (value IS NOT NULL) DESC, value DESC) AS rn
  FROM kept WHERE tier = best_tier)
WHERE rn = 1
