WITH n AS (SELECT label, lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) AS name, (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS is_attack FROM conn_log),
f AS (SELECT *, CASE WHEN name IS NULL THEN NULL WHEN name = 'normal' THEN 'normal'
       WHEN name IN ('neptune', 'smurf', 'back', 'teardrop', 'pod', 'land', 'apache2', 'udpstorm', 'processtable', 'mailbomb') THEN 'dos'
       WHEN name IN ('satan', 'ipsweep', 'nmap', 'portsweep', 'mscan', 'saint') THEN 'probe'
       WHEN name IN ('guess_passwd', 'ftp_write', 'imap', 'phf', 'multihop', 'warezmaster', 'warezclient', 'spy', 'xlock', 'xsnoop', 'snmpguess', 'snmpgetattack', 'sendmail', 'named', 'worm') THEN 'r2l'
       WHEN name IN ('buffer_overflow', 'loadmodule', 'rootkit', 'perl', 'sqlattack', 'xterm', 'ps', 'httptunnel') THEN 'u2r'
       ELSE 'unknown' END AS family FROM n),
c AS (SELECT count(*) AS total, count_if(label IS NULL) AS unlabelled, count_if(NOT is_attack) AS normal, count_if(is_attack) AS attacks,
  count_if(is_attack AND family = 'dos') AS dos, count_if(is_attack AND family = 'probe') AS probe,
  count_if(is_attack AND family = 'r2l') AS r2l, count_if(is_attack AND family = 'u2r') AS u2r,
  count_if(is_attack AND family = 'unknown') AS unknown FROM f)
SELECT total, unlabelled, normal, attacks, coalesce(100.0 * normal / nullif(total, 0), 0.0) AS normal_pct,
  coalesce(100.0 * attacks / nullif(total, 0), 0.0) AS attack_pct, dos, probe, r2l, u2r, unknown FROM c
