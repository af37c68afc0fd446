-- with: engineered
SELECT series, area_id, startTime, roll7d_same_time, roll7d_std FROM engineered
