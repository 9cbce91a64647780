WITH ruled AS (
  SELECT *,
       coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false) AS m1,
       coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m2,
       coalesce(num_failed_logins >= 3, false) AS m3,
       coalesce(root_shell OR (num_root > 0 AND logged_in), false) AS m4,
       coalesce(protocol_type = 'icmp' AND srv_count > 100 AND same_srv_rate > 0.9 AND same_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m5,
       coalesce(is_guest_login AND service IN ('ftp', 'telnet'), false) AS m6,
       coalesce(num_file_creations > 0 AND hot > 0, false) AS m7
  FROM (SELECT DISTINCT ON (conn_id) * FROM conn_log) WHERE src_ip IS NOT NULL
), alerts AS (
  SELECT *, greatest(CASE WHEN m1 THEN 3 END, CASE WHEN m2 THEN 3 END, CASE WHEN m3 THEN 2 END, CASE WHEN m4 THEN 4 END, CASE WHEN m5 THEN 3 END, CASE WHEN m6 THEN 1 END, CASE WHEN m7 THEN 2 END) AS severity,
         coalesce(ts - lag(ts) OVER (PARTITION BY src_ip ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens
  FROM ruled WHERE m1 OR m2 OR m3 OR m4 OR m5 OR m6 OR m7
), grouped AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY src_ip ORDER BY ts) AS incident FROM alerts
)
SELECT src_ip, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS alerts, count(DISTINCT dst_ip) AS targets, count(DISTINCT service) AS services,
       list_filter([CASE WHEN bool_or(m1) THEN 'R01_SYN_FLOOD' END, CASE WHEN bool_or(m2) THEN 'R02_PORT_SCAN' END, CASE WHEN bool_or(m3) THEN 'R03_BRUTE_FORCE_LOGIN' END,
                    CASE WHEN bool_or(m4) THEN 'R04_ROOT_COMPROMISE' END, CASE WHEN bool_or(m5) THEN 'R05_ICMP_FLOOD' END, CASE WHEN bool_or(m6) THEN 'R06_GUEST_SENSITIVE_SERVICE' END,
                    CASE WHEN bool_or(m7) THEN 'R07_SUSPICIOUS_FILE_ACTIVITY' END], lambda x: x IS NOT NULL) AS rules,
       CASE max(severity) WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS max_severity
FROM grouped GROUP BY src_ip, incident
