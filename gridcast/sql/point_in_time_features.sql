-- with: normalize_feed, day_ahead, latest_actual
WITH known AS (
  SELECT d.series, d.area_id, d.startTime AS target, a.startTime AS period,
         first(a.value ORDER BY a.publishTime DESC, (a.value IS NOT NULL) DESC, a.value DESC) AS value
  FROM day_ahead d JOIN normalize_feed a
    ON a.kind = 'actual' AND a.series = d.series AND a.area_id = d.area_id
   AND a.startTime > d.startTime - INTERVAL 192 HOUR AND a.startTime <= d.startTime - INTERVAL 24 HOUR
   AND a.publishTime <= CAST(CAST(d.startTime AS DATE) AS TIMESTAMP) - INTERVAL 1 SECOND
  GROUP BY ALL),
features AS (
  SELECT series, area_id, target,
         max(value) FILTER (period = target - INTERVAL 24 HOUR) AS actual_24h,
         max(value) FILTER (period = target - INTERVAL 48 HOUR) AS actual_48h,
         CASE WHEN count(value) >= 144 THEN avg(value) END AS mean_7d
  FROM known GROUP BY ALL)
SELECT d.series, d.area_id, d.startTime, d.value AS forecast, f.actual_24h, f.actual_48h, f.mean_7d, l.actual
FROM day_ahead d
LEFT JOIN features f ON f.series = d.series AND f.area_id = d.area_id AND f.target = d.startTime
LEFT JOIN latest_actual l ON l.series = d.series AND l.area_id = d.area_id AND l.startTime = d.startTime
