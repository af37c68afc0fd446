-- with: wide
SELECT series, table_name, area_id, startTime, actual, forecast
FROM (SELECT *, row_number() OVER w <= floor(count(*) OVER (PARTITION BY series, area_id) * (1 - 0.2::DOUBLE)) AS early
      FROM wide WINDOW w AS (PARTITION BY series, area_id ORDER BY startTime)),
     (VALUES ('wide'), ('train'), ('valid')) AS t(table_name)
WHERE table_name = 'wide' OR (table_name = 'train') = early
