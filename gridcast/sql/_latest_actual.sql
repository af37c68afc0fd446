-- with: latest_publication
SELECT series, area_id, startTime, value AS actual
FROM latest_publication WHERE kind = 'actual' AND value IS NOT NULL
