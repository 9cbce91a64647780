SELECT conn_id, 'NOT_R07_SUSPICIOUS_FILE_ACTIVITY' AS rule_id, 'MEDIUM' AS severity FROM conn_log WHERE NOT coalesce(num_file_creations > 0 AND hot > 0, false)
