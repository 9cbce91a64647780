WITH edges AS (
  SELECT 'host:' || src_ip AS host, 'service:' || service AS service, count(*) AS weight,
         count_if(coalesce((lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal'), false)) AS attack_count
  FROM conn_log WHERE src_ip IS NOT NULL AND service IS NOT NULL GROUP BY 1, 2
), adj AS (SELECT host AS node, service AS neighbor FROM edges UNION ALL SELECT service, host FROM edges)
SELECT DISTINCT node, neighbor FROM adj WHERE node IN ('host:10.250.0.9', 'service:ftp', 'host:0.0.0.0')
