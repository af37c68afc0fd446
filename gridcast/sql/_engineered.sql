-- with: wide
SELECT series, area_id, startTime, actual, forecast,
       lag(actual, 1) OVER w AS lag_1,
       lag(actual, 48) OVER w AS lag_48,
       lag(actual, 96) OVER w AS lag_96,
       CASE WHEN count(actual) OVER f >= 144 THEN avg(actual) OVER f END AS roll7d_same_time,
       CASE WHEN count(actual) OVER f >= 144 THEN stddev_samp(actual) OVER f END AS roll7d_std,
       sin(2 * pi() * hour(startTime) / 24) AS hour_sin,
       cos(2 * pi() * hour(startTime) / 24) AS hour_cos,
       CAST(isodow(startTime) - 1 AS SMALLINT) AS dow,
       CAST(CASE WHEN isodow(startTime) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
       lag(actual - forecast, 48) OVER w AS forecast_error_lag1
FROM wide
WINDOW w AS (PARTITION BY series, area_id ORDER BY startTime),
       f AS (PARTITION BY series, area_id ORDER BY startTime
             ROWS BETWEEN 383 PRECEDING AND 48 PRECEDING)
