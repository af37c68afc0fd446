-- with: wide
SELECT d.area_id, d.startTime, d.actual AS demand, s.actual AS supply, s.actual - d.actual AS margin
FROM wide d JOIN wide s ON d.area_id = s.area_id AND d.startTime = s.startTime
WHERE d.series = 'demand' AND s.series = 'supply' AND d.actual IS NOT NULL AND s.actual IS NOT NULL
