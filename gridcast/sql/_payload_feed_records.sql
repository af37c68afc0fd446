-- with: payload_fields
SELECT DISTINCT f.dataset_code, d.series, d.kind, d.sum_components, f.area_id, f.request_day,
       f.body_digest, f.rec_no,
       CASE WHEN regexp_full_match(f.publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(f.publishTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(f.publishTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(f.publishTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(f.publishTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(f.publishTime, '%Y-%m-%d %H:%M:%S+00:00') END AS publishTime,
       CASE WHEN regexp_full_match(f.startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(f.startTime, '%Y-%m-%dT%H:%M:%SZ') WHEN regexp_full_match(f.startTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(f.startTime, '%Y-%m-%dT%H:%M:%S.%gZ') WHEN regexp_full_match(f.startTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN try_strptime(f.startTime, '%Y-%m-%d %H:%M:%S+00:00') END AS startTime,
       f.value
FROM payload_fields f JOIN feed_datasets d ON f.dataset_code = d.dataset_code
