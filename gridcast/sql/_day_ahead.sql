-- with: normalize_feed
SELECT series, area_id, startTime, publishTime, value FROM (
  SELECT *, row_number() OVER (
      PARTITION BY series, area_id, startTime
      ORDER BY publishTime DESC, (value IS NOT NULL) DESC, value DESC) AS rn
  FROM normalize_feed
  WHERE kind = 'forecast' AND publishTime IS NOT NULL AND startTime IS NOT NULL
    AND publishTime <= CAST(CAST(startTime AS DATE) AS TIMESTAMP) - INTERVAL 1 SECOND)
WHERE rn = 1
