WITH edges AS (
  SELECT 'host:' || src_ip AS host, 'service:' || service AS service, count(*) AS weight,
         count_if(coalesce((lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal'), false)) AS attack_count
  FROM conn_log WHERE src_ip IS NOT NULL AND service IS NOT NULL GROUP BY 1, 2
), deg AS (
  SELECT host AS node, 'host' AS kind, count(*) AS degree FROM edges GROUP BY 1
  UNION ALL SELECT service, 'service', count(*) FROM edges GROUP BY 1
), p AS (SELECT 'host:' AS prefix UNION ALL SELECT 'service:')
SELECT prefix, count(node) AS nodes, coalesce(avg(degree), 0.0) AS avg_degree FROM p LEFT JOIN deg ON starts_with(node, prefix) GROUP BY prefix
