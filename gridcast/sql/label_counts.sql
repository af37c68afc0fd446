-- with: normalize_feed
SELECT 'series' AS grouping, series AS label, count(*) AS n FROM normalize_feed GROUP BY series
UNION ALL
SELECT 'kind', kind, count(*) FROM normalize_feed GROUP BY kind
UNION ALL
SELECT 'all', 'all', count(*) FROM normalize_feed
