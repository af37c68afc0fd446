-- with: payload_latest
SELECT series, kind, area_id, request_day, startTime, publishTime, value FROM payload_latest
