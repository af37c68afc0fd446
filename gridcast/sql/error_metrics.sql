-- with: wide
SELECT series, area_id, count(*) AS n, avg(abs(actual - forecast)) AS mae,
       sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse
FROM wide WHERE actual IS NOT NULL AND forecast IS NOT NULL
GROUP BY series, area_id
