-- with: describe_agg
SELECT series, area_id, s.statistic, s.stat_order, s.actual, s.forecast
FROM describe_agg, LATERAL (VALUES
  ('count', 1, a_count, f_count), ('mean', 2, a_mean, f_mean), ('std', 3, a_std, f_std),
  ('min', 4, a_min, f_min), ('5%', 5, a_p05, f_p05), ('25%', 6, a_p25, f_p25),
  ('50%', 7, a_p50, f_p50), ('75%', 8, a_p75, f_p75), ('95%', 9, a_p95, f_p95),
  ('max', 10, a_max, f_max)) AS s(statistic, stat_order, actual, forecast)
