-- with: day_ahead
SELECT series, area_id, startTime, publishTime, value FROM day_ahead
