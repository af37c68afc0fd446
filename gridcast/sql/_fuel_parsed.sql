SELECT area_id, fuelType,
       CASE WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(publishTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(publishTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(publishTime, '%Y-%m-%d %H:%M:%S+00:00') END AS publishTime,
       CASE WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(startTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(startTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(startTime, '%Y-%m-%d %H:%M:%S+00:00') END AS startTime,
       CASE WHEN isnan(generation) THEN NULL ELSE generation END AS generation
FROM fuel_generation
