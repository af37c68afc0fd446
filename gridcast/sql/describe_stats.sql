-- with: described
SELECT series, area_id, statistic, stat_order, actual, forecast FROM described
