-- with: normalize_feed
SELECT series, kind, area_id, startTime, publishTime, value FROM (
  SELECT *, row_number() OVER (
      PARTITION BY series, kind, area_id, startTime
      ORDER BY (publishTime IS NULL) DESC, publishTime DESC, (value IS NOT NULL) DESC, value DESC) AS rn
  FROM normalize_feed WHERE startTime IS NOT NULL)
WHERE rn = 1
