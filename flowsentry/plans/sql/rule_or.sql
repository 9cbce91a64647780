SELECT conn_id, 'R03_BRUTE_FORCE_LOGIN_OR_R04_ROOT_COMPROMISE' AS rule_id, 'CRITICAL' AS severity,
  coalesce(num_failed_logins >= 3, false) AS matched_a, coalesce(root_shell OR (num_root > 0 AND logged_in), false) AS matched_b
FROM conn_log WHERE coalesce(num_failed_logins >= 3, false) OR coalesce(root_shell OR (num_root > 0 AND logged_in), false)
