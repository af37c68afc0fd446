-- with: engineered
SELECT series, area_id, startTime, lag_1, lag_48, lag_96 FROM engineered
