-- with: normalize_feed
SELECT series, kind, area_id, publishTime, startTime, value FROM normalize_feed
