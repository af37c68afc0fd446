-- with: zscores
SELECT series, area_id, startTime, 'forecast' AS baseline, actual, z_forecast_baseline AS z
FROM zscores WHERE abs(z_forecast_baseline) > 2.5
UNION ALL
SELECT series, area_id, startTime, 'actual', actual, z_actual_baseline
FROM zscores WHERE abs(z_actual_baseline) > 2.5
