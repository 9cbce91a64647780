WITH n AS (SELECT lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) AS name, (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS is_attack FROM conn_log)
SELECT CASE WHEN name IS NULL THEN NULL WHEN name = 'normal' THEN 'normal'
       WHEN name IN ('neptune', 'smurf', 'back', 'teardrop', 'pod', 'land', 'apache2', 'udpstorm', 'processtable', 'mailbomb') THEN 'dos'
       WHEN name IN ('satan', 'ipsweep', 'nmap', 'portsweep', 'mscan', 'saint') THEN 'probe'
       WHEN name IN ('guess_passwd', 'ftp_write', 'imap', 'phf', 'multihop', 'warezmaster', 'warezclient', 'spy', 'xlock', 'xsnoop', 'snmpguess', 'snmpgetattack', 'sendmail', 'named', 'worm') THEN 'r2l'
       WHEN name IN ('buffer_overflow', 'loadmodule', 'rootkit', 'perl', 'sqlattack', 'xterm', 'ps', 'httptunnel') THEN 'u2r'
       ELSE 'unknown' END AS family, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM conn_log) AS pct FROM n WHERE is_attack GROUP BY 1
