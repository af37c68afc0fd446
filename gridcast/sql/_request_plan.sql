SELECT d.dataset_code, a.area_id, CAST(t.day AS DATE) AS request_day, d.route,
       CASE WHEN d.time_param = 'publishTime'
                 THEN 'publishTime=' || replace(strftime(t.day - INTERVAL 1 SECOND, '%Y-%m-%dT%H:%M:%SZ'), ':', '%3A')
            WHEN d.time_param = 'settlementDate'
                 THEN 'settlementDateFrom=' || strftime(t.day, '%Y-%m-%d')
                      || '&settlementDateTo=' || strftime(t.day, '%Y-%m-%d') END AS query
FROM feed_datasets d, grid_areas a,
     range(TIMESTAMP '2025-11-10', TIMESTAMP '2025-11-25' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(day)
