-- with: request_plan
SELECT dataset_code, area_id, request_day, route, query FROM request_plan
