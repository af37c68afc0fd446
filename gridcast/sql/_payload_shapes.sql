SELECT payload_id, dataset_code, area_id, request_day, http_status, body,
       CASE WHEN body IS NULL THEN 'null'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body::JSON) = 'ARRAY' THEN 'array'
            WHEN json_type(body::JSON) = 'OBJECT' THEN 'object'
            ELSE 'scalar' END AS shape
FROM api_payloads
