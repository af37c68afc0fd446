-- with: latest_actual
WITH ends AS (
  SELECT series, area_id, min(startTime) AS first, max(startTime) AS last FROM latest_actual GROUP BY ALL),
trends AS (
  SELECT a.series, a.area_id, a.startTime, any_value(a.actual) AS actual,
         CASE WHEN a.startTime - INTERVAL 84 HOUR >= any_value(e.first)
               AND a.startTime + INTERVAL 84 HOUR <= any_value(e.last)
              THEN sum(w.actual * CASE WHEN abs(epoch(w.startTime) - epoch(a.startTime)) = 302400 THEN 0.5 ELSE 1 END)
                 / sum(CASE WHEN abs(epoch(w.startTime) - epoch(a.startTime)) = 302400 THEN 0.5 ELSE 1 END) END AS trend
  FROM latest_actual a JOIN ends e USING (series, area_id)
  JOIN latest_actual w ON w.series = a.series AND w.area_id = a.area_id
   AND w.startTime BETWEEN a.startTime - INTERVAL 84 HOUR AND a.startTime + INTERVAL 84 HOUR
  GROUP BY a.series, a.area_id, a.startTime),
slots AS (
  SELECT *, isodow(startTime) AS dow, hour(startTime) * 2 + minute(startTime) // 30 AS half_hour FROM trends),
effects AS (
  SELECT series, area_id, dow, half_hour, avg(actual - trend) AS effect FROM slots GROUP BY ALL),
seasons AS (
  SELECT series, area_id, dow, half_hour, effect - avg(effect) OVER (PARTITION BY series, area_id) AS seasonal
  FROM effects)
SELECT series, area_id, startTime, actual, trend, seasonal, actual - trend - seasonal AS resid
FROM slots JOIN seasons USING (series, area_id, dow, half_hour)
