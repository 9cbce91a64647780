WITH ruled AS (
  SELECT *, (lower(regexp_replace(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.$', '')) <> 'normal') AS is_attack,
       coalesce(flag = 'S0' AND "count" > 50 AND serror_rate > 0.5 AND serror_rate::VARCHAR NOT ILIKE '%nan%', false) AS m1,
       coalesce("count" > 50 AND diff_srv_rate > 0.5 AND diff_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m2,
       coalesce(num_failed_logins >= 3, false) AS m3,
       coalesce(root_shell OR (num_root > 0 AND logged_in), false) AS m4,
       coalesce(protocol_type = 'icmp' AND srv_count > 100 AND same_srv_rate > 0.9 AND same_srv_rate::VARCHAR NOT ILIKE '%nan%', false) AS m5,
       coalesce(is_guest_login AND service IN ('ftp', 'telnet'), false) AS m6,
       coalesce(num_file_creations > 0 AND hot > 0, false) AS m7
  FROM holdout_log
)
SELECT 'R01_SYN_FLOOD' AS rule_id, count_if(m1 AND is_attack) AS tp, count_if(m1 AND NOT is_attack) AS fp,
         count_if(NOT m1 AND NOT is_attack) AS tn, count_if(NOT m1 AND is_attack) AS fn FROM ruled
UNION ALL SELECT 'R02_PORT_SCAN' AS rule_id, count_if(m2 AND is_attack) AS tp, count_if(m2 AND NOT is_attack) AS fp,
         count_if(NOT m2 AND NOT is_attack) AS tn, count_if(NOT m2 AND is_attack) AS fn FROM ruled
UNION ALL SELECT 'R03_BRUTE_FORCE_LOGIN' AS rule_id, count_if(m3 AND is_attack) AS tp, count_if(m3 AND NOT is_attack) AS fp,
         count_if(NOT m3 AND NOT is_attack) AS tn, count_if(NOT m3 AND is_attack) AS fn FROM ruled
UNION ALL SELECT 'R04_ROOT_COMPROMISE' AS rule_id, count_if(m4 AND is_attack) AS tp, count_if(m4 AND NOT is_attack) AS fp,
         count_if(NOT m4 AND NOT is_attack) AS tn, count_if(NOT m4 AND is_attack) AS fn FROM ruled
UNION ALL SELECT 'R05_ICMP_FLOOD' AS rule_id, count_if(m5 AND is_attack) AS tp, count_if(m5 AND NOT is_attack) AS fp,
         count_if(NOT m5 AND NOT is_attack) AS tn, count_if(NOT m5 AND is_attack) AS fn FROM ruled
UNION ALL SELECT 'R06_GUEST_SENSITIVE_SERVICE' AS rule_id, count_if(m6 AND is_attack) AS tp, count_if(m6 AND NOT is_attack) AS fp,
         count_if(NOT m6 AND NOT is_attack) AS tn, count_if(NOT m6 AND is_attack) AS fn FROM ruled
UNION ALL SELECT 'R07_SUSPICIOUS_FILE_ACTIVITY' AS rule_id, count_if(m7 AND is_attack) AS tp, count_if(m7 AND NOT is_attack) AS fp,
         count_if(NOT m7 AND NOT is_attack) AS tn, count_if(NOT m7 AND is_attack) AS fn FROM ruled
