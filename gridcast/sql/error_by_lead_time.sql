-- with: normalize_feed, latest_actual
WITH fc AS (
  SELECT DISTINCT series, area_id, startTime, publishTime, value FROM normalize_feed
  WHERE kind = 'forecast' AND publishTime IS NOT NULL AND startTime IS NOT NULL
    AND value IS NOT NULL)
SELECT fc.series, fc.area_id,
       CAST(floor((epoch_us(fc.startTime) - epoch_us(fc.publishTime)) / 3600000000.0) AS INTEGER)
           AS lead_hours,
       count(*) AS n, avg(abs(a.actual - fc.value)) AS mae, avg(a.actual - fc.value) AS mean_error
FROM fc JOIN latest_actual a USING (series, area_id, startTime)
GROUP BY ALL
