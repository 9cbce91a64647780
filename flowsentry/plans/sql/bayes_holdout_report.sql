WITH lab AS (SELECT *, md5('42:' || CAST(conn_id AS VARCHAR)) AS h FROM conn_log WHERE label IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY h, conn_id) AS rn, count(*) OVER () AS n FROM lab),
parts AS (SELECT *, CASE WHEN rn <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS part FROM ranked),
trainset AS (SELECT * FROM parts WHERE part = 'train'), testset AS (SELECT * FROM parts WHERE part = 'test'),
ev AS (
  SELECT CASE WHEN (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') THEN 'attack' ELSE 'normal' END AS cls, protocol_type, service, flag, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS bucket
  FROM trainset WHERE label IS NOT NULL
), counts AS (
  SELECT cls, 'protocol_type' AS feature, protocol_type AS value, count(*) AS n FROM ev GROUP BY 1, 3
  UNION ALL SELECT cls, 'service', service, count(*) FROM ev GROUP BY 1, 3
  UNION ALL SELECT cls, 'flag', flag, count(*) FROM ev GROUP BY 1, 3
  UNION ALL SELECT cls, 'same_srv_rate', bucket, count(*) FROM ev GROUP BY 1, 3
), nc AS (SELECT cls, sum(n) AS nc FROM counts WHERE feature = 'protocol_type' GROUP BY cls),
tot AS (SELECT sum(nc) AS total FROM nc),
dom AS (SELECT feature, count(DISTINCT value) AS d FROM counts GROUP BY feature),
t AS (SELECT row_number() OVER () AS rid, conn_id, protocol_type, service, flag, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS bucket FROM testset),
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
  LEFT JOIN counts m ON m.cls = nc.cls AND m.feature = tl.feature AND m.value = tl.value
  GROUP BY tl.rid, tl.conn_id, nc.cls
),
best AS (SELECT rid, conn_id, arg_max(cls, (score, CASE WHEN cls = 'normal' THEN 1 ELSE 0 END)) AS predicted FROM scores GROUP BY rid, conn_id),
pred AS (SELECT DISTINCT conn_id, predicted FROM best),
truth AS (SELECT conn_id, (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS is_attack FROM testset),
c AS (SELECT count_if((predicted = 'attack') AND is_attack) AS tp, count_if((predicted = 'attack') AND NOT is_attack) AS fp,
         count_if(NOT (predicted = 'attack') AND NOT is_attack) AS tn, count_if(NOT (predicted = 'attack') AND is_attack) AS fn FROM truth JOIN pred USING (conn_id))
SELECT (SELECT count(*) FROM trainset) AS train_rows, tp + fp + tn + fn AS test_rows, tp, fp, tn, fn,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2.0 * (coalesce(tp / nullif(tp + fp, 0), 0.0) * coalesce(tp / nullif(tp + fn, 0), 0.0))
           / nullif(coalesce(tp / nullif(tp + fp, 0), 0.0) + coalesce(tp / nullif(tp + fn, 0), 0.0), 0), 0.0) AS f1,
  coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy,
  coalesce(tn / nullif(tn + fp, 0), 0.0) AS specificity FROM c
