-- with: wide
SELECT series, area_id, startTime,
       CASE WHEN row_number() OVER (PARTITION BY series, area_id ORDER BY startTime)
                 <= greatest(1, floor(count(*) OVER (PARTITION BY series, area_id) * (1 - 0.2::DOUBLE)))
            THEN 'train' ELSE 'valid' END AS split
FROM wide WHERE actual IS NOT NULL AND forecast IS NOT NULL
