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
SELECT conn_id, src_ip, m1::INT + m2::INT + m3::INT + m4::INT + m5::INT + m6::INT + m7::INT AS n_rules FROM ruled WHERE m1 OR m2 OR m3 OR m4 OR m5 OR m6 OR m7
