WITH ev AS (
  SELECT CASE WHEN (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') THEN 'attack' ELSE 'normal' END AS cls, protocol_type, service, flag, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS bucket
  FROM conn_log WHERE label IS NOT NULL
), counts AS (
  SELECT cls, 'protocol_type' AS feature, protocol_type AS value, count(*) AS n FROM ev GROUP BY 1, 3
  UNION ALL SELECT cls, 'service', service, count(*) FROM ev GROUP BY 1, 3
  UNION ALL SELECT cls, 'flag', flag, count(*) FROM ev GROUP BY 1, 3
  UNION ALL SELECT cls, 'same_srv_rate', bucket, count(*) FROM ev GROUP BY 1, 3
),
nc AS (SELECT cls, sum(n) AS class_rows FROM counts WHERE feature = 'protocol_type' GROUP BY cls),
dom AS (SELECT feature, count(DISTINCT value) AS domain FROM counts GROUP BY feature)
SELECT c.cls, c.feature, c.value, c.n, nc.class_rows, dom.domain FROM counts c JOIN nc USING (cls) JOIN dom USING (feature)
