WITH ruled AS (
  SELECT ts, (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS is_attack,
       coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false) AS m1,
       coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m2,
       coalesce(num_failed_logins >= 3, false) AS m3,
       coalesce(root_shell OR (num_root > 0 AND logged_in), false) AS m4,
       coalesce(protocol_type = 'icmp' AND srv_count > 100 AND same_srv_rate > 0.9 AND same_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m5,
       coalesce(is_guest_login AND service IN ('ftp', 'telnet'), false) AS m6,
       coalesce(num_file_creations > 0 AND hot > 0, false) AS m7
  FROM conn_log
)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  count(*) AS connections, count_if(m1 OR m2 OR m3 OR m4 OR m5 OR m6 OR m7) AS alerts, count_if(coalesce(is_attack, false)) AS attacks,
  CASE max(greatest(CASE WHEN m1 THEN 3 END, CASE WHEN m2 THEN 3 END, CASE WHEN m3 THEN 2 END, CASE WHEN m4 THEN 4 END, CASE WHEN m5 THEN 3 END, CASE WHEN m6 THEN 1 END, CASE WHEN m7 THEN 2 END)) WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS max_severity
FROM ruled GROUP BY 1, 2
