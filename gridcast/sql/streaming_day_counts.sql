-- with: normalize_feed
SELECT series, kind, area_id, CAST(startTime AS DATE) AS settlement_date,
       count(DISTINCT startTime) AS n_periods,
       count(DISTINCT startTime) IN (46, 48, 50) AS complete
FROM normalize_feed WHERE startTime IS NOT NULL
GROUP BY ALL
