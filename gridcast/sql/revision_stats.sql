-- with: normalize_feed
WITH per_period AS (
  SELECT series, kind, area_id, startTime, count(*) AS n,
         min(publishTime) AS first_pub, max(publishTime) AS last_pub
  FROM normalize_feed WHERE startTime IS NOT NULL GROUP BY ALL)
SELECT series, kind, area_id, sum(n)::BIGINT AS n_rows, count(*) AS n_periods,
       count(*) FILTER (WHERE last_pub > first_pub) AS n_revised,
       coalesce(max(epoch_us(last_pub) - epoch_us(first_pub)) FILTER (WHERE last_pub > first_pub)
                / 3600000000.0, 0.0)::DOUBLE AS max_span_hours
FROM per_period GROUP BY series, kind, area_id
