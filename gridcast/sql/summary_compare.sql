-- with: described
SELECT series, area_id, statistic, stat_order,
       round_even(actual * 10.0, 0) / 10.0 AS actual,
       round_even(forecast * 10.0, 0) / 10.0 AS forecast,
       round_even((forecast - actual) * 10.0, 0) / 10.0 AS delta,
       round_even(CASE WHEN actual <> 0 THEN 100.0 * (forecast - actual) / actual END * 100.0, 0) / 100.0
           AS delta_pct
FROM described
