-- with: latest_publication
SELECT series, kind, area_id, startTime, CAST(startTime AS DATE) AS settlement_date,
       CAST((hour(startTime) * 60 + minute(startTime)) // 30 + 1 AS SMALLINT) AS settlement_period
FROM latest_publication
