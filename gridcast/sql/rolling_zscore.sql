-- with: zscores
SELECT series, area_id, startTime, actual, z_forecast_baseline, z_actual_baseline FROM zscores
