WITH rec AS (
  SELECT ts::DATE AS day, * FROM (SELECT DISTINCT ON (conn_id) * FROM conn_log WHERE label IS NOT NULL)
  UNION ALL SELECT ts::DATE, * FROM (SELECT DISTINCT ON (conn_id) * FROM holdout_log WHERE label IS NOT NULL)
), ev AS (
  SELECT row_number() OVER () AS rid, day, CASE WHEN lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal' THEN 'attack' ELSE 'normal' END AS cls,
         [protocol_type, service, flag, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN isnan(same_srv_rate) THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END] AS vals
  FROM rec WHERE day IS NOT NULL
), long AS (SELECT rid, day, cls, unnest([1, 2, 3, 4]) AS feature, unnest(vals) AS value FROM ev),
daily AS (SELECT day, cls, feature, value, count(*) AS n FROM long GROUP BY ALL),
counts AS (  -- one model for each day and history
  SELECT d.day, h.history, m.cls, m.feature, m.value, sum(m.n) AS n
  FROM (SELECT DISTINCT day FROM ev) d, (VALUES ('all'), ('week')) h(history), daily m
  WHERE m.day < d.day AND (h.history = 'all' OR m.day >= d.day - 7) GROUP BY ALL
), nc AS (SELECT day, history, cls, sum(n) AS nc FROM counts WHERE feature = 1 GROUP BY ALL),
tot AS (SELECT day, history, sum(nc) AS total FROM nc GROUP BY ALL),
dom AS (SELECT day, history, feature, count(DISTINCT value) AS d FROM counts GROUP BY ALL),
scores AS (
  SELECT l.rid, l.day, nc.history, nc.cls, any_value(tot.total) AS total, any_value(l.cls) AS actual,
         ln(any_value(nc.nc) / any_value(tot.total)) + sum(ln((coalesce(c.n, 0) + 1.0) / (nc.nc + dom.d))) AS score
  FROM long l JOIN nc ON nc.day = l.day JOIN tot ON tot.day = l.day AND tot.history = nc.history
  JOIN dom ON dom.day = l.day AND dom.history = nc.history AND dom.feature = l.feature
  LEFT JOIN counts c ON c.day = l.day AND c.history = nc.history AND c.cls = nc.cls AND c.feature = l.feature AND c.value = l.value
  GROUP BY l.rid, l.day, nc.history, nc.cls
), best AS (
  SELECT day, history, any_value(total)::BIGINT AS train_records, any_value(actual) = 'attack' AS attack,
         arg_max(cls, (round(score, 10), CASE WHEN cls = 'normal' THEN 1 ELSE 0 END)) = 'attack' AS hit
  FROM scores GROUP BY rid, day, history
)
SELECT day, history, any_value(train_records) AS train_records, count_if(hit AND attack) AS tp, count_if(hit AND NOT attack) AS fp,
       count_if(NOT hit AND NOT attack) AS tn, count_if(NOT hit AND attack) AS fn, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM best GROUP BY day, history
