-- with: payload_feed_records
SELECT dataset_code, series, kind, area_id, request_day, startTime, publishTime, value FROM (
  SELECT *, row_number() OVER (
      PARTITION BY dataset_code, area_id, request_day, startTime
      ORDER BY (publishTime IS NULL) DESC, publishTime DESC, (value IS NOT NULL) DESC, value DESC) AS rn
  FROM (
    SELECT dataset_code, series, kind, area_id, request_day, publishTime, startTime, value
    FROM payload_feed_records
    WHERE NOT sum_components
      AND (kind <> 'forecast'
           OR (CAST(startTime AS DATE) = request_day AND publishTime IS NOT NULL
               AND publishTime <= CAST(request_day AS TIMESTAMP) - INTERVAL 1 SECOND))
    UNION ALL
    SELECT dataset_code, series, kind, area_id, request_day, publishTime, startTime,
           coalesce(sum(value), 0.0)
    FROM payload_feed_records
    WHERE sum_components AND publishTime IS NOT NULL AND startTime IS NOT NULL
    GROUP BY dataset_code, series, kind, area_id, request_day, publishTime, startTime)
  WHERE startTime IS NOT NULL)
WHERE rn = 1
