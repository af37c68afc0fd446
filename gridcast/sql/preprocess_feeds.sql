-- with: wide
SELECT series, area_id, startTime, CAST(startTime AS DATE) AS settlement_date,
       CAST((hour(startTime) * 60 + minute(startTime)) // 30 + 1 AS SMALLINT) AS settlement_period,
       actual, forecast,
       CASE WHEN row_number() OVER (PARTITION BY series, area_id ORDER BY startTime)
                 <= floor(count(*) OVER (PARTITION BY series, area_id) * (1 - 0.2::DOUBLE))
            THEN 'train' ELSE 'valid' END AS split
FROM wide
