-- with: payload_shapes, payload_records
SELECT r.payload_id, r.dataset_code, r.area_id, r.request_day, md5(r.body) AS body_digest,
       CAST(r.rec_no AS INTEGER) AS rec_no,
       CASE WHEN r.shape = 'array' OR r.has_data THEN json_extract_string(r.rec, '$."' || 'publishTime' || '"') ELSE json_extract_string(r.body, '$."' || 'publishTime' || '"' || '[' || r.rec_no || ']') END AS publishTime,
       CASE WHEN r.shape = 'array' OR r.has_data THEN json_extract_string(r.rec, '$."' || 'startTime' || '"') ELSE json_extract_string(r.body, '$."' || 'startTime' || '"' || '[' || r.rec_no || ']') END AS startTime,
       CASE WHEN r.shape = 'array' OR r.has_data THEN json_extract_string(r.rec, '$."' || 'settlementDate' || '"') ELSE json_extract_string(r.body, '$."' || 'settlementDate' || '"' || '[' || r.rec_no || ']') END AS settlementDate,
       TRY_CAST(CASE WHEN r.shape = 'array' OR r.has_data THEN json_extract_string(r.rec, '$."' || 'settlementPeriod' || '"') ELSE json_extract_string(r.body, '$."' || 'settlementPeriod' || '"' || '[' || r.rec_no || ']') END AS INTEGER) AS settlementPeriod,
       CASE WHEN r.shape = 'array' OR r.has_data THEN json_extract_string(r.rec, '$."' || 'fuelType' || '"') ELSE json_extract_string(r.body, '$."' || 'fuelType' || '"' || '[' || r.rec_no || ']') END AS fuelType,
       CASE WHEN regexp_full_match(CASE WHEN r.shape = 'array' OR r.has_data THEN json_extract_string(r.rec, '$."' || d.value_field || '"') ELSE json_extract_string(r.body, '$."' || d.value_field || '"' || '[' || r.rec_no || ']') END, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(CASE WHEN r.shape = 'array' OR r.has_data THEN json_extract_string(r.rec, '$."' || d.value_field || '"') ELSE json_extract_string(r.body, '$."' || d.value_field || '"' || '[' || r.rec_no || ']') END AS DOUBLE) END AS value
FROM payload_records r LEFT JOIN feed_datasets d ON r.dataset_code = d.dataset_code
