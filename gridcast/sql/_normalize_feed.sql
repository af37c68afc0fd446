-- with: raw_feeds, sum_components
SELECT series, kind, area_id, publishTime, startTime, value FROM raw_feeds
UNION ALL
SELECT 'supply', 'actual', area_id, publishTime, startTime, value FROM sum_components
