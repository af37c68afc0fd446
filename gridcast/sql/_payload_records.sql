-- with: payload_shapes
SELECT s.*, i AS rec_no,
       CASE WHEN shape = 'array' THEN json_extract(body, '$[' || i || ']')
            WHEN has_data THEN json_extract(body, '$.data[' || i || ']') END AS rec
FROM (SELECT *,
             shape = 'object' AND list_contains(json_keys(body), 'data') AS has_data,
             CASE WHEN shape = 'array' THEN json_array_length(body)
                  WHEN shape = 'object' AND list_contains(json_keys(body), 'data')
                       THEN coalesce(json_array_length(body, '$.data'), 0)
                  WHEN shape = 'object'
                       THEN coalesce(list_max(list_transform(json_keys(body),
                            lambda k: coalesce(json_array_length(body, '$."' || k || '"'), 0))), 0)
                  ELSE 0 END AS n_records
      FROM payload_shapes) s,
     LATERAL (SELECT unnest(range(0, s.n_records::BIGINT)) AS i)
