-- with: wide
SELECT series, area_id, CAST(month(startTime) AS INTEGER) AS month,
       quantile_cont(actual, 0.05) AS p05, quantile_cont(actual, 0.5) AS p50,
       quantile_cont(actual, 0.95) AS p95
FROM wide GROUP BY ALL
