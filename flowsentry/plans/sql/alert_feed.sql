WITH ruled AS (
  SELECT *, (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS is_attack,
       coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false) AS m1,
       coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m2,
       coalesce(num_failed_logins >= 3, false) AS m3,
       coalesce(root_shell OR (num_root > 0 AND logged_in), false) AS m4,
       coalesce(protocol_type = 'icmp' AND srv_count > 100 AND same_srv_rate > 0.9 AND same_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m5,
       coalesce(is_guest_login AND service IN ('ftp', 'telnet'), false) AS m6,
       coalesce(num_file_creations > 0 AND hot > 0, false) AS m7
  FROM conn_log
), r AS (SELECT conn_id, list_filter([CASE WHEN m1 THEN 'R01_SYN_FLOOD' END, CASE WHEN m2 THEN 'R02_PORT_SCAN' END, CASE WHEN m3 THEN 'R03_BRUTE_FORCE_LOGIN' END, CASE WHEN m4 THEN 'R04_ROOT_COMPROMISE' END, CASE WHEN m5 THEN 'R05_ICMP_FLOOD' END, CASE WHEN m6 THEN 'R06_GUEST_SENSITIVE_SERVICE' END, CASE WHEN m7 THEN 'R07_SUSPICIOUS_FILE_ACTIVITY' END], lambda x: x IS NOT NULL) AS t, greatest(CASE WHEN m1 THEN 3 END, CASE WHEN m2 THEN 3 END, CASE WHEN m3 THEN 2 END, CASE WHEN m4 THEN 4 END, CASE WHEN m5 THEN 3 END, CASE WHEN m6 THEN 1 END, CASE WHEN m7 THEN 2 END) AS k FROM ruled)
SELECT conn_id, CASE WHEN len(t) = 0 THEN 'OK - ninguna regla activada'
  ELSE 'ALERTA [' || CASE k WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END || '] - reglas activadas: ' || array_to_string(t, ' ') || ' ' END AS alert FROM r
