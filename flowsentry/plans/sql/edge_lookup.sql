WITH edges AS (
  SELECT 'host:' || src_ip AS host, 'service:' || service AS service, count(*) AS weight,
         count_if(coalesce((lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal'), false)) AS attack_count
  FROM conn_log WHERE src_ip IS NOT NULL AND service IS NOT NULL GROUP BY 1, 2
),
req AS (SELECT DISTINCT 'service:' || service AS a, 'host:' || src_ip AS b FROM holdout_log WHERE src_ip IS NOT NULL AND service IS NOT NULL)
SELECT a, b, coalesce(e.weight, 0) AS weight, coalesce(e.attack_count, 0) AS attack_count,
  coalesce(e.attack_count / nullif(e.weight, 0), 0.0) AS rate
FROM req LEFT JOIN edges e ON least(a, b) = least(e.host, e.service) AND greatest(a, b) = greatest(e.host, e.service)
