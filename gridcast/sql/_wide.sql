-- with: latest_publication
SELECT series, area_id, startTime,
       max(value) FILTER (WHERE kind = 'actual') AS actual,
       max(value) FILTER (WHERE kind = 'forecast') AS forecast
FROM latest_publication
GROUP BY series, area_id, startTime
