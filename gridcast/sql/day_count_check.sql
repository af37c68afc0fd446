-- with: latest_publication
WITH per_day AS (
  SELECT series, area_id, CAST(startTime AS DATE) AS settlement_date,
         count(DISTINCT startTime) FILTER (WHERE kind = 'actual') AS n_actual,
         count(DISTINCT startTime) FILTER (WHERE kind = 'forecast') AS n_forecast
  FROM latest_publication GROUP BY ALL)
SELECT series, area_id, 'actual' AS kind, settlement_date, n_actual AS n_periods
FROM per_day WHERE n_actual NOT IN (46, 48, 50)
UNION ALL
SELECT series, area_id, 'forecast', settlement_date, n_forecast
FROM per_day WHERE n_forecast NOT IN (46, 48, 50)
