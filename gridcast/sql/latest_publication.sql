-- with: latest_publication
SELECT series, kind, area_id, startTime, publishTime, value FROM latest_publication
