SELECT 'demand_forecast_history' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demand_forecast_history)) AS n_repeated,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(publishTime, '%Y-%m-%d %H:%M:%S+00:00') END) IS NULL) AS n_bad_publish,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(startTime, '%Y-%m-%d %H:%M:%S+00:00') END) IS NULL) AS n_bad_start,
       count(*) FILTER (WHERE nationalDemand IS NULL OR isnan(nationalDemand)) AS n_null_value
FROM demand_forecast_history
UNION ALL
SELECT 'indicated_forecast_history' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM indicated_forecast_history)) AS n_repeated,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(publishTime, '%Y-%m-%d %H:%M:%S+00:00') END) IS NULL) AS n_bad_publish,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(startTime, '%Y-%m-%d %H:%M:%S+00:00') END) IS NULL) AS n_bad_start,
       count(*) FILTER (WHERE indicatedGeneration IS NULL OR isnan(indicatedGeneration)) AS n_null_value
FROM indicated_forecast_history
UNION ALL
SELECT 'demand_outturn' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demand_outturn)) AS n_repeated,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(publishTime, '%Y-%m-%d %H:%M:%S+00:00') END) IS NULL) AS n_bad_publish,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(startTime, '%Y-%m-%d %H:%M:%S+00:00') END) IS NULL) AS n_bad_start,
       count(*) FILTER (WHERE initialTransmissionSystemDemandOutturn IS NULL OR isnan(initialTransmissionSystemDemandOutturn)) AS n_null_value
FROM demand_outturn
UNION ALL
SELECT 'fuel_generation' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fuel_generation)) AS n_repeated,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(publishTime, '%Y-%m-%d %H:%M:%S+00:00') END) IS NULL) AS n_bad_publish,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(startTime, '%Y-%m-%d %H:%M:%S+00:00') END) IS NULL) AS n_bad_start,
       count(*) FILTER (WHERE generation IS NULL OR isnan(generation)) AS n_null_value
FROM fuel_generation
