-- with: payload_shapes
SELECT payload_id, dataset_code, area_id, request_day, http_status, shape AS reason
FROM payload_shapes WHERE shape IN ('null', 'malformed', 'scalar')
