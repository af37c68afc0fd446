-- with: wide
SELECT w.series, g.region, count(DISTINCT w.area_id) AS n_areas, count(*) AS n,
       avg(abs(w.actual - w.forecast)) AS mae, avg(w.actual - w.forecast) AS mean_error
FROM wide w JOIN grid_areas g ON w.area_id = g.area_id
WHERE w.actual IS NOT NULL AND w.forecast IS NOT NULL
GROUP BY w.series, g.region
