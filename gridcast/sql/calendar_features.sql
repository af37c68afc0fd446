-- with: wide
SELECT series, area_id, startTime, CAST(hour(startTime) AS INTEGER) AS hour,
       CAST(isodow(startTime) - 1 AS SMALLINT) AS dow, CAST(month(startTime) AS INTEGER) AS month,
       CAST(CASE WHEN isodow(startTime) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
       sin(2 * pi() * hour(startTime) / 24) AS hour_sin,
       cos(2 * pi() * hour(startTime) / 24) AS hour_cos
FROM wide
