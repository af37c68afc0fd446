-- with: wide
SELECT series, area_id, startTime, actual, forecast,
       actual - forecast AS error,
       abs(actual - forecast) AS abs_error,
       isodow(startTime) >= 6 AS is_weekend,
       month(startTime) IN (12, 1, 2) AS is_winter,
       month(startTime) IN (6, 7, 8) AS is_summer,
       hour(startTime) BETWEEN 16 AND 21 AS is_peak,
       CAST(abs(hour(startTime) - 18) AS INTEGER) AS peak_distance
FROM wide
