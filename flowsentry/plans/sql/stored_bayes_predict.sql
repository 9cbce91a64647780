WITH nc AS (SELECT cls, sum(n) AS nc FROM nb_counts WHERE feature = 'protocol_type' GROUP BY cls),
tot AS (SELECT sum(nc) AS total FROM nc),
dom AS (SELECT feature, count(DISTINCT value) AS d FROM nb_counts GROUP BY feature),
t AS (SELECT row_number() OVER () AS rid, conn_id, protocol_type, service, flag, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS bucket FROM holdout_log),
tl AS (
  SELECT rid, conn_id, 'protocol_type' AS feature, protocol_type AS value FROM t
  UNION ALL SELECT rid, conn_id, 'service', service FROM t
  UNION ALL SELECT rid, conn_id, 'flag', flag FROM t
  UNION ALL SELECT rid, conn_id, 'same_srv_rate', bucket FROM t
),
scores AS (
  SELECT tl.rid, tl.conn_id, nc.cls,
         ln(any_value(nc.nc) / any_value(tot.total)) + sum(ln((coalesce(m.n, 0) + 1.0) / (nc.nc + dom.d))) AS score
  FROM tl CROSS JOIN nc CROSS JOIN tot JOIN dom ON dom.feature = tl.feature
  LEFT JOIN nb_counts m ON m.cls = nc.cls AND m.feature = tl.feature AND m.value = tl.value
  GROUP BY tl.rid, tl.conn_id, nc.cls
),
best AS (SELECT rid, conn_id, arg_max(cls, (score, CASE WHEN cls = 'normal' THEN 1 ELSE 0 END)) AS predicted FROM scores GROUP BY rid, conn_id)
SELECT conn_id, predicted FROM best
