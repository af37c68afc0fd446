-- with: rolling
SELECT series, area_id, startTime, actual_mean_7d, actual_std_7d, forecast_mean_7d, forecast_std_7d
FROM rolling
