-- with: rolling
SELECT series, area_id, startTime, actual,
       CASE WHEN forecast_std_7d <> 0 THEN (actual - forecast_mean_7d) / forecast_std_7d END AS z_forecast_baseline,
       CASE WHEN actual_std_7d <> 0 THEN (actual - actual_mean_7d) / actual_std_7d END AS z_actual_baseline
FROM rolling
