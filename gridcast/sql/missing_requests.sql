-- with: request_plan, payload_shapes
SELECT p.dataset_code, p.area_id, p.request_day FROM request_plan p
WHERE NOT EXISTS (SELECT 1 FROM payload_shapes s
                  WHERE s.dataset_code = p.dataset_code AND s.area_id = p.area_id
                    AND s.request_day = p.request_day AND s.http_status = 200
                    AND s.shape IN ('array', 'object'))
