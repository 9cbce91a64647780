SELECT conn_id, num_failed_logins FROM conn_log WHERE coalesce(num_failed_logins >= 3, false)
