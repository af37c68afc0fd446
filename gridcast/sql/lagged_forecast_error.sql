-- with: engineered
SELECT series, area_id, startTime, forecast_error_lag1 FROM engineered
