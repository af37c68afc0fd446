-- with: sum_components
SELECT area_id, publishTime, startTime, value, n_rows FROM sum_components
