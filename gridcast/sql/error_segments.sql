-- with: segments
SELECT series, area_id, startTime, error, abs_error, is_weekend, is_winter, is_summer, is_peak,
       peak_distance
FROM segments
