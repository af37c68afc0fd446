-- with: day_ahead, latest_actual
SELECT f.series, f.area_id, count(*) AS n, avg(abs(a.actual - f.value)) AS mae,
       sqrt(avg((a.actual - f.value) * (a.actual - f.value))) AS rmse,
       avg(a.actual - f.value) AS mean_error
FROM day_ahead f JOIN latest_actual a USING (series, area_id, startTime)
WHERE f.value IS NOT NULL
GROUP BY f.series, f.area_id
