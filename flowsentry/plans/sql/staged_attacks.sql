WITH ruled AS (
  SELECT conn_id, src_ip, dst_ip, ts,
       coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false) AS m1,
       coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m2,
       coalesce(num_failed_logins >= 3, false) AS m3,
       coalesce(root_shell OR (num_root > 0 AND logged_in), false) AS m4,
       coalesce(protocol_type = 'icmp' AND srv_count > 100 AND same_srv_rate > 0.9 AND same_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m5,
       coalesce(is_guest_login AND service IN ('ftp', 'telnet'), false) AS m6,
       coalesce(num_file_creations > 0 AND hot > 0, false) AS m7
  FROM (SELECT DISTINCT ON (conn_id) * FROM conn_log)
), logins AS (
  SELECT l.src_ip, l.dst_ip, l.ts, max(s.ts) AS scan_ts
  FROM (SELECT DISTINCT src_ip, dst_ip, ts FROM ruled WHERE m3) l JOIN ruled s ON s.m2 AND s.src_ip = l.src_ip AND s.ts < l.ts GROUP BY ALL
)
SELECT r.conn_id, r.src_ip, r.dst_ip, arg_max(l.scan_ts, l.ts) AS scan_ts, max(l.ts) AS login_ts, r.ts AS root_ts
FROM ruled r JOIN logins l ON l.src_ip = r.src_ip AND l.dst_ip = r.dst_ip AND l.ts < r.ts
WHERE r.m4 GROUP BY r.conn_id, r.src_ip, r.dst_ip, r.ts
