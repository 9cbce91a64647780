WITH rec AS (SELECT *, lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) AS name FROM (SELECT DISTINCT ON (conn_id) * FROM conn_log WHERE label IS NOT NULL)),
long AS (
  UNPIVOT (SELECT CASE WHEN name IS NULL THEN NULL WHEN name = 'normal' THEN 'normal'
       WHEN name IN ('neptune', 'smurf', 'back', 'teardrop', 'pod', 'land', 'apache2', 'udpstorm', 'processtable', 'mailbomb') THEN 'dos'
       WHEN name IN ('satan', 'ipsweep', 'nmap', 'portsweep', 'mscan', 'saint') THEN 'probe'
       WHEN name IN ('guess_passwd', 'ftp_write', 'imap', 'phf', 'multihop', 'warezmaster', 'warezclient', 'spy', 'xlock', 'xsnoop', 'snmpguess', 'snmpgetattack', 'sendmail', 'named', 'worm') THEN 'r2l'
       WHEN name IN ('buffer_overflow', 'loadmodule', 'rootkit', 'perl', 'sqlattack', 'xterm', 'ps', 'httptunnel') THEN 'u2r'
       ELSE 'unknown' END AS family,
                  duration::DOUBLE AS duration, src_bytes::DOUBLE AS src_bytes, dst_bytes::DOUBLE AS dst_bytes, land::DOUBLE AS land, wrong_fragment::DOUBLE AS wrong_fragment, urgent::DOUBLE AS urgent, hot::DOUBLE AS hot, num_failed_logins::DOUBLE AS num_failed_logins, logged_in::DOUBLE AS logged_in, num_compromised::DOUBLE AS num_compromised, root_shell::DOUBLE AS root_shell, su_attempted::DOUBLE AS su_attempted, num_root::DOUBLE AS num_root, num_file_creations::DOUBLE AS num_file_creations, num_shells::DOUBLE AS num_shells, num_access_files::DOUBLE AS num_access_files, num_outbound_cmds::DOUBLE AS num_outbound_cmds, is_hot_login::DOUBLE AS is_hot_login, is_guest_login::DOUBLE AS is_guest_login, "count"::DOUBLE AS "count", srv_count::DOUBLE AS srv_count, serror_rate::DOUBLE AS serror_rate, srv_serror_rate::DOUBLE AS srv_serror_rate, rerror_rate::DOUBLE AS rerror_rate, srv_rerror_rate::DOUBLE AS srv_rerror_rate, same_srv_rate::DOUBLE AS same_srv_rate, diff_srv_rate::DOUBLE AS diff_srv_rate, srv_diff_host_rate::DOUBLE AS srv_diff_host_rate, dst_host_count::DOUBLE AS dst_host_count, dst_host_srv_count::DOUBLE AS dst_host_srv_count, dst_host_same_srv_rate::DOUBLE AS dst_host_same_srv_rate, dst_host_diff_srv_rate::DOUBLE AS dst_host_diff_srv_rate, dst_host_same_src_port_rate::DOUBLE AS dst_host_same_src_port_rate, dst_host_srv_diff_host_rate::DOUBLE AS dst_host_srv_diff_host_rate, dst_host_serror_rate::DOUBLE AS dst_host_serror_rate, dst_host_srv_serror_rate::DOUBLE AS dst_host_srv_serror_rate, dst_host_rerror_rate::DOUBLE AS dst_host_rerror_rate, dst_host_srv_rerror_rate::DOUBLE AS dst_host_srv_rerror_rate
           FROM rec)
  ON COLUMNS(* EXCLUDE family) INTO NAME attribute VALUE v
),
ranked AS (  -- a value's mid-rank among the normal records
  SELECT attribute, v, family, n, sum(n) FILTER (family = 'normal') OVER below AS before, sum(n) FILTER (family = 'normal') OVER here AS same,
         sum(n) FILTER (family = 'normal') OVER (PARTITION BY attribute) AS normals
  FROM (SELECT attribute, v, family, count(*) AS n FROM long WHERE NOT isnan(v) GROUP BY ALL)
  WINDOW below AS (PARTITION BY attribute ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), here AS (PARTITION BY attribute, v)
)
SELECT attribute, family, sum(n * (coalesce(before, 0) + coalesce(same, 0) / 2.0)) / (sum(n) * any_value(normals)) AS separation
FROM ranked WHERE family <> 'normal' AND normals > 0 GROUP BY attribute, family
