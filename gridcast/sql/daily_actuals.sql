-- with: payload_latest
SELECT dataset_code, area_id, request_day, startTime, publishTime, value
FROM payload_latest WHERE kind = 'actual'
