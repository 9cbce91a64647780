WITH t AS (
  SELECT row_number() OVER () AS rid, *,
         lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) AS name
  FROM holdout_log
),
a AS (
  SELECT *, CASE WHEN name IN ('neptune', 'smurf', 'back', 'teardrop', 'pod', 'land', 'apache2', 'udpstorm', 'processtable', 'mailbomb') THEN 'dos'
       WHEN name IN ('satan', 'ipsweep', 'nmap', 'portsweep', 'mscan', 'saint') THEN 'probe'
       WHEN name IN ('guess_passwd', 'ftp_write', 'imap', 'phf', 'multihop', 'warezmaster', 'warezclient', 'spy', 'xlock', 'xsnoop', 'snmpguess', 'snmpgetattack', 'sendmail', 'named', 'worm') THEN 'r2l'
       WHEN name IN ('buffer_overflow', 'loadmodule', 'rootkit', 'perl', 'sqlattack', 'xterm', 'ps', 'httptunnel') THEN 'u2r'
       ELSE 'unknown' END AS family
  FROM t WHERE name <> 'normal'
),
rules AS (
  SELECT rid, coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false)
           OR coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false)
           OR coalesce(num_failed_logins >= 3, false)
           OR coalesce(root_shell OR (num_root > 0 AND logged_in), false)
           OR coalesce(protocol_type = 'icmp' AND srv_count > 100 AND same_srv_rate > 0.9 AND same_srv_rate::VARCHAR NOT ILIKE '%nan%', false)
           OR coalesce(is_guest_login AND service IN ('ftp', 'telnet'), false)
           OR coalesce(num_file_creations > 0 AND hot > 0, false) AS caught
  FROM a
),
nc AS (SELECT cls, sum(n) AS nc FROM nb_counts WHERE feature = 'protocol_type' GROUP BY cls),
tot AS (SELECT sum(nc) AS total FROM nc),
dom AS (SELECT feature, count(DISTINCT value) AS d FROM nb_counts GROUP BY feature),
b AS (SELECT rid, protocol_type, service, flag, CASE WHEN same_srv_rate IS NULL THEN NULL WHEN same_srv_rate::VARCHAR ILIKE '%nan%' THEN 'HIGH' WHEN same_srv_rate < 0.33 THEN 'LOW' WHEN same_srv_rate < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS bucket FROM a),
bl AS (
  SELECT rid, 'protocol_type' AS feature, protocol_type AS value FROM b
  UNION ALL SELECT rid, 'service', service FROM b
  UNION ALL SELECT rid, 'flag', flag FROM b
  UNION ALL SELECT rid, 'same_srv_rate', bucket FROM b
),
scores AS (
  SELECT bl.rid, nc.cls,
         ln(any_value(nc.nc) / any_value(tot.total)) + sum(ln((coalesce(m.n, 0) + 1.0) / (nc.nc + dom.d))) AS score
  FROM bl CROSS JOIN nc CROSS JOIN tot JOIN dom ON dom.feature = bl.feature
  LEFT JOIN nb_counts m ON m.cls = nc.cls AND m.feature = bl.feature AND m.value = bl.value
  GROUP BY bl.rid, nc.cls
),
bayes AS (SELECT rid, arg_max(cls, (score, CASE WHEN cls = 'normal' THEN 1 ELSE 0 END)) = 'attack' AS caught FROM scores GROUP BY rid),
x AS (SELECT rid, [CAST(land AS DOUBLE), CAST(logged_in AS DOUBLE), CAST(root_shell AS DOUBLE), CAST(is_guest_login AS DOUBLE), serror_rate::DOUBLE, srv_serror_rate::DOUBLE, rerror_rate::DOUBLE, srv_rerror_rate::DOUBLE, same_srv_rate::DOUBLE, diff_srv_rate::DOUBLE, srv_diff_host_rate::DOUBLE, dst_host_same_srv_rate::DOUBLE, dst_host_diff_srv_rate::DOUBLE, dst_host_same_src_port_rate::DOUBLE, dst_host_srv_diff_host_rate::DOUBLE, dst_host_serror_rate::DOUBLE, dst_host_srv_serror_rate::DOUBLE, dst_host_rerror_rate::DOUBLE, dst_host_srv_rerror_rate::DOUBLE, CASE WHEN protocol_type = 'tcp' THEN 1.0 ELSE 0.0 END::DOUBLE, CASE WHEN protocol_type = 'udp' THEN 1.0 ELSE 0.0 END::DOUBLE, CASE WHEN protocol_type = 'icmp' THEN 1.0 ELSE 0.0 END::DOUBLE] AS x FROM a),
l0 AS (SELECT unnest(weights) AS w, unnest(bias) AS b, unnest(generate_series(1, len(bias))) AS j FROM nn_layers WHERE layer = 0),
l1 AS (SELECT weights[1] AS w, bias[1] AS b FROM nn_layers WHERE layer = 1),
h AS (SELECT rid, j, greatest(list_dot_product(l0.w, x.x) + l0.b, 0.0) AS v FROM x CROSS JOIN l0),
z AS (SELECT h.rid, sum(h.v * l1.w[h.j]) + any_value(l1.b) AS z FROM h CROSS JOIN l1 GROUP BY h.rid),
net AS (SELECT rid, coalesce(1.0 / (1.0 + exp(-z)) > 0.5 AND (1.0 / (1.0 + exp(-z)))::VARCHAR NOT ILIKE '%nan%', false) AS caught FROM z),
verdicts AS (
  SELECT 'rules' AS detector, rid, caught FROM rules
  UNION ALL SELECT 'bayes', rid, caught FROM bayes
  UNION ALL SELECT 'network', rid, caught FROM net
)
SELECT v.detector, a.family, count(*) AS attacks, count_if(v.caught) AS detected, count_if(v.caught) / count(*) AS recall
FROM a JOIN verdicts v USING (rid)
GROUP BY v.detector, a.family
