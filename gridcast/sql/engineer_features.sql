-- with: engineered
SELECT series, area_id, startTime, actual, forecast, lag_1, lag_48, lag_96, roll7d_same_time,
       roll7d_std, hour_sin, hour_cos, dow, is_weekend, forecast_error_lag1
FROM engineered
