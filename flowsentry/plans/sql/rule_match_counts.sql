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
)
SELECT 'R01_SYN_FLOOD' AS rule_id, 1 AS position, 'HIGH' AS severity, count_if(m1) AS matches, count_if(m1 AND coalesce(is_attack, false)) AS attack_matches FROM ruled
UNION ALL SELECT 'R02_PORT_SCAN' AS rule_id, 2 AS position, 'HIGH' AS severity, count_if(m2) AS matches, count_if(m2 AND coalesce(is_attack, false)) AS attack_matches FROM ruled
UNION ALL SELECT 'R03_BRUTE_FORCE_LOGIN' AS rule_id, 3 AS position, 'MEDIUM' AS severity, count_if(m3) AS matches, count_if(m3 AND coalesce(is_attack, false)) AS attack_matches FROM ruled
UNION ALL SELECT 'R04_ROOT_COMPROMISE' AS rule_id, 4 AS position, 'CRITICAL' AS severity, count_if(m4) AS matches, count_if(m4 AND coalesce(is_attack, false)) AS attack_matches FROM ruled
UNION ALL SELECT 'R05_ICMP_FLOOD' AS rule_id, 5 AS position, 'HIGH' AS severity, count_if(m5) AS matches, count_if(m5 AND coalesce(is_attack, false)) AS attack_matches FROM ruled
UNION ALL SELECT 'R06_GUEST_SENSITIVE_SERVICE' AS rule_id, 6 AS position, 'LOW' AS severity, count_if(m6) AS matches, count_if(m6 AND coalesce(is_attack, false)) AS attack_matches FROM ruled
UNION ALL SELECT 'R07_SUSPICIOUS_FILE_ACTIVITY' AS rule_id, 7 AS position, 'MEDIUM' AS severity, count_if(m7) AS matches, count_if(m7 AND coalesce(is_attack, false)) AS attack_matches FROM ruled
UNION ALL SELECT 'MULTIPLE', 8, NULL, count_if(m1::INT + m2::INT + m3::INT + m4::INT + m5::INT + m6::INT + m7::INT >= 2), count_if(m1::INT + m2::INT + m3::INT + m4::INT + m5::INT + m6::INT + m7::INT >= 2 AND coalesce(is_attack, false)) FROM ruled
