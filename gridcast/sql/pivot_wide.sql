-- with: wide
SELECT series, area_id, startTime, actual, forecast FROM wide
